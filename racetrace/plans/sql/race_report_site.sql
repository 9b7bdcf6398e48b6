SELECT session_key, driver_number, m.year, m.location, m.meeting_name, wet, full_name, d.team_name,
       min(t.color) AS team_color
FROM starters
JOIN races USING (session_key)
LEFT JOIN meetings m USING (meeting_key)
LEFT JOIN (
    SELECT session_key, count(*) FILTER (lower(trim(condition, ' ')) = 'rain') > 0 AS wet
    FROM races JOIN readings r ON r.meeting_key = races.meeting_key AND instant BETWEEN starts AND ends
    GROUP BY session_key
) USING (session_key)
LEFT JOIN drivers d USING (session_key, driver_number)
LEFT JOIN teams t ON lower(trim(t.team_name, ' ')) = lower(trim(d.team_name, ' '))
GROUP BY ALL
