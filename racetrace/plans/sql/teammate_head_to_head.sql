SELECT session_name, driver_a, driver_b, count(*) AS duels, count(*) FILTER (finish_a < finish_b) AS a_ahead,
       count(*) FILTER (finish_b < finish_a) AS b_ahead
FROM duels
WHERE session_name IN ('Race', 'Qualifying')
GROUP BY ALL
