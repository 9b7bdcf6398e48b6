WITH listed_races AS (
    SELECT DISTINCT base_url, $integer(session_key) AS session_key
    FROM elements WHERE starts_with(request, 'sessions?') AND $text(session_name) = 'Race'
), race_calls AS (
    SELECT r.*, response_id, fetched_at, row_number() OVER own AS result_no,
           lead(response_id) OVER own AS next_id, lead(fetched_at) OVER own AS next_at
    FROM listed_races r
    JOIN calls c ON is_good AND c.base_url = r.base_url AND request = 'position?session_key=' || session_key
    WINDOW own AS (PARTITION BY r.base_url, session_key ORDER BY response_id)
), finishes AS (
    SELECT response_id, driver_number, first(position ORDER BY instant DESC, src_seq) AS finish_position
    FROM position_records WHERE driver_number IS NOT NULL AND position IS NOT NULL AND instant IS NOT NULL
    GROUP BY ALL
)
SELECT base_url, session_key, driver_number, min(response_id) AS from_response,
       last(next_id ORDER BY response_id) AS to_response, finish_position,
       first(fetched_at ORDER BY response_id) AS valid_from, last(next_at ORDER BY response_id) AS valid_to
FROM (
    SELECT *, result_no - row_number() OVER (
        PARTITION BY base_url, session_key, driver_number, finish_position ORDER BY result_no
    ) AS run
    FROM race_calls JOIN finishes USING (response_id)
)
GROUP BY base_url, session_key, driver_number, finish_position, run
