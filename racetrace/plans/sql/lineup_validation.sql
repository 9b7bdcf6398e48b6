SELECT session_key, count(driver_number) AS starters, count(DISTINCT team) AS teams,
       count(driver_number) FILTER (team IS NULL) AS without_team, starters = 20 AND teams = 10 AS valid
FROM (
    SELECT DISTINCT session_key, driver_number, nullif(lower(trim(team_name, ' ')), '') AS team
    FROM races LEFT JOIN starters USING (session_key) LEFT JOIN drivers USING (session_key, driver_number)
)
GROUP BY session_key
