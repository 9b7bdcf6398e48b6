SELECT location, session_name, meeting_key, session_key, driver_number, position, datetime FROM flat
