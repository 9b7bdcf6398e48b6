SELECT session_key, driver_number, full_name, d.team_name, coalesce(min(t.color), s.color) AS color,
       IF(min(t.color) IS NULL, 'palette', 'team') AS color_source
FROM starter_colors s
LEFT JOIN drivers d USING (session_key, driver_number)
LEFT JOIN teams t ON lower(trim(t.team_name, ' ')) = lower(trim(d.team_name, ' '))
GROUP BY session_key, driver_number, full_name, d.team_name, s.color
