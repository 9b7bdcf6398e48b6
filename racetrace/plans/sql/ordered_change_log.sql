SELECT session_key, row_number() OVER (PARTITION BY session_key ORDER BY event_no, src_seq) - 1 AS row_index,
       event_no, IF(event_no = 1, 'lineup', 'change') AS kind, src_seq, driver_number, position
FROM numbered
