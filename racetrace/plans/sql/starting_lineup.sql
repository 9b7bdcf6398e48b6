SELECT session_key, src_seq, driver_number, position FROM numbered WHERE event_no = 1
