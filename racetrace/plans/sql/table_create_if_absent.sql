SELECT table_name, column_name, data_type, IF(is_calendar, row_count, 0) AS row_count,
       IF(is_calendar, non_null, 0) AS non_null
FROM (SELECT *, table_name IN ('meetings', 'sessions') AS is_calendar FROM stored_columns)
