SELECT base_url, meeting_key, session_key, src_seq, driver_number, position, date FROM listed_positions
