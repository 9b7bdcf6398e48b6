SELECT meeting_key, meeting_name, session_type, session_name, session_key
FROM meetings LEFT JOIN sessions USING (meeting_key)
