SELECT location, driver_number, position, event_no FROM home_race
