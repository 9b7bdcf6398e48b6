SELECT session_key, driver_number, min(event_no) AS first_event,
       string_agg(coalesce(position::VARCHAR, 'null'), ',' ORDER BY event_no) AS positions
FROM timeline
GROUP BY session_key, driver_number, (event_no - 1) // 1000
