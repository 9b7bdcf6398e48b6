SELECT session_key
FROM sessions
WHERE session_name = 'Race' AND meeting_key IN (SELECT meeting_key FROM meetings WHERE year = 2023)
