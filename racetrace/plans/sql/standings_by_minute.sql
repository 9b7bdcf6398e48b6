WITH per_minute AS (
    SELECT session_key, date_trunc('minute', instant) AS minute_start, driver_number,
           last(position ORDER BY instant) AS position, count(*) AS changes
    FROM race_steps GROUP BY ALL
)
SELECT m.session_key, m.minute_start, driver_number, last(position ORDER BY p.minute_start) AS position,
       max(IF(p.minute_start = m.minute_start, changes, 0)) AS changes
FROM (SELECT DISTINCT session_key, minute_start FROM per_minute) m
JOIN per_minute p ON p.session_key = m.session_key AND p.minute_start <= m.minute_start
GROUP BY m.session_key, m.minute_start, driver_number
