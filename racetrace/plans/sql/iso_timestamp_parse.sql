SELECT DISTINCT session_key, src_seq, date,
       CASE WHEN date IS NULL THEN 'missing' WHEN instant IS NULL THEN 'unreadable' ELSE 'ok' END AS state,
       instant, strftime(instant, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS utc_text
FROM timed
