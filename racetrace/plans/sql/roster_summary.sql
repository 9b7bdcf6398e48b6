SELECT session_key, count(arrival) AS starters,
       coalesce(string_agg(driver_number, ',' ORDER BY arrival) FILTER (arrival IS NOT NULL), '') AS roster,
       max(last_event) AS max_event_no, count(driver_number) - count(arrival) AS late_drivers
FROM (
    SELECT session_key, driver_number, max(event_no) AS last_event,
           min(src_seq) FILTER (event_no = 1 AND driver_number IS NOT NULL) AS arrival
    FROM numbered GROUP BY ALL
)
GROUP BY session_key
