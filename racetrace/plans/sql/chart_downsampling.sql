SELECT session_key, driver_number, (event_no - 1) * 50 // n AS bucket,
       min(event_no) AS first_event, max(event_no) AS last_event,
       first(position ORDER BY event_no) AS first_position, last(position ORDER BY event_no) AS last_position,
       min(position) AS best_position, max(position) AS worst_position
FROM timeline JOIN (SELECT session_key, count(*) AS n FROM axis GROUP BY ALL) USING (session_key)
GROUP BY ALL
