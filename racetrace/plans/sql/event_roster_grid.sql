SELECT session_key, event_no, driver_number, src_seq IS NOT NULL AS reported, position
FROM grid LEFT JOIN reports USING (session_key, event_no, driver_number)
