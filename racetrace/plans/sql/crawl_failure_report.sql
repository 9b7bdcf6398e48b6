SELECT base_url, count(*) AS calls, count(*) FILTER (is_good) AS good,
       count(*) FILTER (status = 200 AND NOT is_good) AS bad_body, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (coalesce(status, 0) NOT IN (200, 429)) AS failed, count(DISTINCT request) AS requests,
       requests - count(DISTINCT request) FILTER (is_good) AS unanswered,
       count(*) FILTER (is_paced AND gap < INTERVAL 300 MILLISECONDS) AS too_fast
FROM (
    SELECT *, starts_with(request, 'position?') AS is_paced,
           fetched_at - lag(fetched_at) OVER (PARTITION BY base_url, is_paced ORDER BY fetched_at, response_id) AS gap
    FROM calls
)
GROUP BY base_url
