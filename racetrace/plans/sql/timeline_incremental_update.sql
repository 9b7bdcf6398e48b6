WITH log AS (
    SELECT *, dense_rank() OVER (PARTITION BY session_key ORDER BY instant NULLS FIRST) AS event_no FROM refetched
),
counted AS (
    SELECT session_key, driver_number, event_no, first(position ORDER BY src_seq) AS position
    FROM log WHERE driver_number IS NOT NULL AND (event_no = 1 OR position IS NOT NULL) GROUP BY ALL
)
SELECT session_key, event_no, driver_number, position, true AS rebuilt
FROM (SELECT DISTINCT session_key, event_no FROM log)
JOIN (SELECT session_key, driver_number FROM counted WHERE event_no = 1) USING (session_key)
ASOF JOIN counted USING (session_key, driver_number, event_no)
UNION ALL
SELECT *, false FROM timeline ANTI JOIN refetched USING (session_key)
