WITH beginnings AS (
    SELECT session_key, meeting_key, session_name, min(instant) AS began
    FROM changes JOIN distinct_sessions USING (session_key) GROUP BY ALL
),
matched AS (
    SELECT r.session_key, last(q.session_key ORDER BY q.began, q.session_key) AS qualifying_key
    FROM beginnings r
    LEFT JOIN beginnings q ON q.session_name = 'Qualifying' AND q.meeting_key = r.meeting_key AND q.began < r.began
    GROUP BY ALL
)
SELECT r.session_key, r.driver_number, r.start_position, r.finish_position, qualifying_key,
       q.finish_position AS qualified, r.start_position - q.finish_position AS grid_drop
FROM race_results r
JOIN matched USING (session_key)
LEFT JOIN results q ON q.session_key = qualifying_key AND q.driver_number = r.driver_number
