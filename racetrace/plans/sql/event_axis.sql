SELECT session_key, event_no FROM axis
