WITH RECURSIVE turns AS (
    -- What a request's first, second and third call get.
    SELECT base_url, request, turn, status, is_good, body
    FROM (
        SELECT *, row_number() OVER (PARTITION BY base_url, request ORDER BY response_id) AS recorded_turn FROM calls
    ), range(1, 4) AS wanted(turn)
    WHERE recorded_turn <= turn
    QUALIFY recorded_turn = max(recorded_turn) OVER (PARTITION BY base_url, request, turn)
),
leads AS (
    SELECT base_url, request, turn,
           unnest(IF(
               starts_with(request, 'meetings?'),
               ['sessions?meeting_key=' || $integer(meeting_key), 'weather?meeting_key=' || $integer(meeting_key)],
               ['position?session_key=' || $integer(session_key)]
           )) AS next_request
    FROM (
        SELECT *, unnest(json_extract(CASE WHEN is_good THEN body END, '$[*]')) AS record
        FROM turns WHERE split_part(request, '?', 1) IN ('meetings', 'sessions')
    )
),
first_run AS (
    SELECT base_url, 'meetings?year=2023' AS request, 1 AS turn FROM api_responses
    UNION
    SELECT base_url, next_request, 1 FROM first_run JOIN leads USING (base_url, request, turn)
),
second_run AS (
    SELECT base_url, 'meetings?year=2023' AS request, 2 AS turn FROM api_responses
    UNION
    SELECT l.base_url, next_request, coalesce(earlier.turn, 0) + 1
    FROM second_run JOIN leads l USING (base_url, request, turn)
    LEFT JOIN first_run earlier ON earlier.base_url = l.base_url AND earlier.request = next_request
),
called AS (
    SELECT base_url, request, max(turn) AS turn, coalesce(bool_or(is_good), false) AS is_answered
    FROM (FROM first_run UNION ALL FROM second_run) LEFT JOIN turns USING (base_url, request, turn)
    GROUP BY ALL
),
third_run AS (
    SELECT base_url, request, turn + 1 AS turn FROM called WHERE NOT is_answered
    UNION
    SELECT l.base_url, next_request, coalesce(earlier.turn, 0) + 1
    FROM third_run JOIN leads l USING (base_url, request, turn)
    LEFT JOIN called earlier ON earlier.base_url = l.base_url AND earlier.request = next_request
    WHERE is_answered IS NOT TRUE
)
SELECT base_url, request, run_no::BIGINT AS run_no, status, coalesce(is_good, false) AS good,
       strlen(body) AS body_bytes, json_array_length(CASE WHEN is_good THEN body END)::BIGINT AS records
FROM (
    SELECT *, 1 AS run_no FROM first_run UNION ALL SELECT *, 2 FROM second_run UNION ALL SELECT *, 3 FROM third_run
)
LEFT JOIN turns USING (base_url, request, turn)
WHERE request IS NOT NULL
