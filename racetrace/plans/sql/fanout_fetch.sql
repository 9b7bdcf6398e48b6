SELECT m.base_url, m.meeting_key, src_seq, $integer(session_key) AS session_key,
       $text(session_name) AS session_name, $text(session_type) AS session_type,
       $text(date_start) AS date_start, $text(date_end) AS date_end
FROM (SELECT base_url, $integer(meeting_key) AS meeting_key FROM answered WHERE starts_with(request, 'meetings?')) m
JOIN answered a ON a.base_url = m.base_url AND a.request = 'sessions?meeting_key=' || m.meeting_key
