SELECT resource, parent_key,
       'https://feed.timing.example/v1/' || resource || '?' || parameter || '=' || parent_key AS url, missing
FROM (
    SELECT 'sessions' AS resource, 'meeting_key' AS parameter, meeting_key AS parent_key,
           meeting_key NOT IN (SELECT meeting_key FROM sessions) AS missing
    FROM meetings
    UNION SELECT 'weather', 'meeting_key', meeting_key, meeting_key NOT IN (SELECT meeting_key FROM weather)
    FROM meetings
    UNION SELECT 'position', 'session_key', session_key, session_key NOT IN (SELECT session_key FROM positions)
    FROM sessions
)
