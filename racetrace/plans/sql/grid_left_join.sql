SELECT * FROM grid LEFT JOIN reports USING (session_key, event_no, driver_number)
