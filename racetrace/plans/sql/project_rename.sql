SELECT session_key, driver_number, position, date AS datetime FROM positions
