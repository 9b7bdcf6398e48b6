SELECT * FROM refreshed_flat WHERE session_name = 'Race'
