WITH log AS (
    SELECT *, dense_rank() OVER (PARTITION BY base_url, session_key ORDER BY instant NULLS FIRST) AS event_no
    FROM listed_positions SEMI JOIN ready_feeds USING (base_url)
    WHERE session_name = 'Race'
),
counted AS (
    SELECT base_url, session_key, driver_number, event_no, first(position ORDER BY src_seq) AS position
    FROM log WHERE driver_number IS NOT NULL AND (event_no = 1 OR position IS NOT NULL) GROUP BY ALL
)
SELECT base_url, session_key, event_no, driver_number, position
FROM (SELECT DISTINCT base_url, session_key, event_no FROM log)
JOIN (SELECT base_url, session_key, driver_number FROM counted WHERE event_no = 1) USING (base_url, session_key)
ASOF JOIN counted USING (base_url, session_key, driver_number, event_no)
