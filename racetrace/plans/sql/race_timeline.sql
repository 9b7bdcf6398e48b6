SELECT location, session_name, meeting_key, session_key, driver_number, position, date,
       dense_rank() OVER (PARTITION BY location ORDER BY datetime NULLS FIRST) AS lapno
FROM flat
WHERE session_name = 'Race' AND location IS NOT NULL
