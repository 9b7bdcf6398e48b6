SELECT IF(count(*) = 0, 'empty', 'transferred') AS outcome, count(*) AS rows_moved, count(*) AS target_rows FROM flat
