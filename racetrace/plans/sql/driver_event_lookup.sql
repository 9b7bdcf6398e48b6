SELECT session_key, src_seq, position, instant AS datetime FROM numbered WHERE event_no = 2 AND driver_number = 7
