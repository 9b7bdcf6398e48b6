WITH observed AS (
    SELECT session_key, event_no, e.instant, lower(trim(condition, ' ')) AS condition,
           CASE WHEN isfinite(temperature) THEN temperature END AS temperature
    FROM (SELECT axis.*, meeting_key FROM axis JOIN races USING (session_key) SEMI JOIN starters USING (session_key)) e
    ASOF LEFT JOIN readings r ON e.meeting_key = r.meeting_key AND e.instant >= r.instant
)
SELECT session_key, min(event_no) AS first_event, max(event_no) AS last_event, condition,
       first(instant ORDER BY event_no) AS started_at, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM (
    SELECT *, event_no - row_number() OVER (PARTITION BY session_key, condition ORDER BY event_no) AS run FROM observed
)
GROUP BY session_key, condition, run
