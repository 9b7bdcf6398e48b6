SELECT DISTINCT session_key, src_seq, year, location, meeting_key, driver_number, position, datetime
FROM flat
WHERE session_name = 'Race' AND year IS NOT NULL
