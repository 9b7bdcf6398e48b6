SELECT session_key, count(instant) AS readings,
       count(*) FILTER (lower(trim(condition, ' ')) = 'rain') AS rain_readings,
       IF(readings = 0, NULL, rain_readings > 0) AS wet,
       min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM races LEFT JOIN readings r ON r.meeting_key = races.meeting_key AND instant BETWEEN starts AND ends
GROUP BY session_key
