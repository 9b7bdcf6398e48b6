SELECT session_key, event_no, driver_number, position, event_no::VARCHAR AS event_label,
       driver_number::VARCHAR AS legend_label
FROM reports
