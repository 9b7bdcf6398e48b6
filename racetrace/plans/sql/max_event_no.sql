SELECT session_key, max(event_no) AS max_event_no FROM numbered GROUP BY ALL
