WITH paired AS (SELECT *, least(passer, passed) AS driver_a, greatest(passer, passed) AS driver_b FROM passes),
gaps AS (
    SELECT *, datetime - lag(datetime) OVER (PARTITION BY session_key, driver_a, driver_b ORDER BY datetime) AS gap
    FROM paired
),
spells AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 120 SECONDS)
                  OVER (PARTITION BY session_key, driver_a, driver_b ORDER BY datetime) AS spell
    FROM gaps
)
SELECT session_key, driver_a, driver_b, min(datetime) AS started_at, max(datetime) AS ended_at,
       count(*) AS passes, last(passer ORDER BY datetime) AS winner
FROM spells
GROUP BY session_key, driver_a, driver_b, spell
HAVING count(*) >= 2
