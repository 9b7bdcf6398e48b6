SELECT session_key, src_seq, driver_number, position, instant AS datetime, event_no FROM numbered
