SELECT 'meetings' AS stage, count(*) AS row_count FROM meetings
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'positions', count(*) FROM positions
UNION ALL SELECT 'weather', count(*) FROM weather
UNION ALL SELECT 'session_data', count(*) FROM flat
UNION ALL SELECT 'race_rows', count(*) FROM flat WHERE session_name = 'Race'
UNION ALL SELECT 'events', count(*) FROM axis
UNION ALL SELECT 'timeline_cells', count(*) FROM grid
