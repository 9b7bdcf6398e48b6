WITH RECURSIVE
entries AS (SELECT DISTINCT session_key, driver_key FROM drivers WHERE driver_key IS NOT NULL),
links AS (SELECT DISTINCT a.driver_key, b.driver_key AS other FROM entries a JOIN entries b USING (session_key)),
reach AS (
    SELECT driver_key, driver_key AS origin FROM links GROUP BY ALL HAVING min(other) = driver_key
    UNION
    SELECT other, origin FROM reach JOIN links USING (driver_key)
)
SELECT driver_key, min(origin) AS pool_key, count(*) OVER (PARTITION BY min(origin)) AS pool_size
FROM reach
GROUP BY driver_key
