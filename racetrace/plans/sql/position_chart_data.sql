SELECT session_key, driver_number::VARCHAR AS legend_label, (event_no - 1) // 1000 AS segment, color,
       string_agg(event_no, ',' ORDER BY event_no) AS event_labels,
       string_agg(coalesce(position::VARCHAR, 'null'), ',' ORDER BY event_no) AS positions
FROM timeline JOIN starter_colors USING (session_key, driver_number)
GROUP BY ALL
