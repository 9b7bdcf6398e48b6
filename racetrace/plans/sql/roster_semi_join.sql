SELECT session_key, src_seq, driver_number, position, event_no
FROM numbered SEMI JOIN starters USING (session_key, driver_number)
