SELECT session_key, src_seq, driver_number, position, instant AS datetime FROM numbered WHERE event_no = 2
