SELECT finding, key_value, count(*) AS row_count
FROM (
    SELECT 'session_without_meeting' AS finding, meeting_key AS key_value
    FROM sessions ANTI JOIN meetings USING (meeting_key)
    UNION ALL SELECT 'weather_without_meeting', meeting_key FROM weather ANTI JOIN meetings USING (meeting_key)
    UNION ALL SELECT 'position_without_session', session_key FROM positions ANTI JOIN sessions USING (session_key)
    UNION ALL SELECT 'position_meeting_mismatch', session_key
    FROM positions p JOIN distinct_sessions s USING (session_key) WHERE p.meeting_key != s.meeting_key
    UNION ALL SELECT 'repeated_meeting', meeting_key FROM meetings QUALIFY count(*) OVER (PARTITION BY meeting_key) > 1
    UNION ALL SELECT 'repeated_session', session_key FROM sessions QUALIFY count(*) OVER (PARTITION BY session_key) > 1
)
GROUP BY ALL
