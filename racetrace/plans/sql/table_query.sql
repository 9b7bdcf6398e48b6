SELECT location, session_name, session_key, count(*) AS records FROM flat WHERE year = 2023 GROUP BY ALL
