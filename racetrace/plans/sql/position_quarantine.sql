WITH faults AS (
    SELECT *,
           CASE WHEN session_key NOT IN (SELECT session_key FROM sessions) THEN 'orphan'
                WHEN driver_number IS NULL THEN 'no_driver'
                WHEN instant IS NULL THEN 'bad_date'
                WHEN position IS NULL OR position < 1 OR position > cars THEN 'bad_position' END AS fault
    FROM (SELECT *, count(*) AS copies FROM timed GROUP BY ALL)
    JOIN (SELECT session_key, count(DISTINCT driver_number) AS cars FROM positions GROUP BY ALL) USING (session_key)
)
SELECT session_key, src_seq, copies,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER rivals = 1 THEN 'ok'
            WHEN position = first_value(position) OVER rivals THEN 'resent'
            ELSE 'conflict' END AS verdict
FROM faults
WINDOW rivals AS (PARTITION BY session_key, driver_number, instant, fault ORDER BY src_seq)
