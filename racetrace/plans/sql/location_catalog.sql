SELECT m.location, count(DISTINCT meeting_key) AS meetings, min(m.year) AS first_year, max(m.year) AS last_year,
       count(DISTINCT session_key) AS races,
       count(DISTINCT session_key) FILTER (session_key IN (SELECT session_key FROM positions)) AS races_with_data
FROM meetings m LEFT JOIN races USING (meeting_key)
WHERE m.location IS NOT NULL
GROUP BY m.location
