SELECT location, row_index, event_no, driver_number, position,
       coalesce(
           driver_number IS NOT NULL
           AND min(event_no) OVER (PARTITION BY location, driver_number) = 1
           AND row_index = min(row_index) FILTER (event_no = 1 OR position IS NOT NULL)
                               OVER (PARTITION BY location, driver_number, event_no),
           false
       ) AS charted
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY location ORDER BY datetime NULLS FIRST) AS event_no,
           row_number() OVER (PARTITION BY location ORDER BY datetime NULLS FIRST, session_key, src_seq) - 1
               AS row_index
    FROM flat WHERE session_name = 'Race' AND location IS NOT NULL
)
