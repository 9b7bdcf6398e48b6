SELECT response_id, coalesce(src_seq, -1) AS src_seq,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN NOT is_good THEN 'not_array'
            WHEN src_seq IS NULL THEN 'empty'
            ELSE 'record' END AS outcome,
       session_key, meeting_key, driver_number, position, date
FROM calls LEFT JOIN position_records USING (response_id)
WHERE starts_with(calls.request, 'position?')
