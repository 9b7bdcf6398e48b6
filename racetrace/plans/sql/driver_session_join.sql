SELECT location, session_name, driver_number FROM flat
