SELECT session_key, event_no, e.instant AS datetime, r.instant AS observed_at, temperature, humidity, condition
FROM (SELECT axis.*, meeting_key FROM axis JOIN races USING (session_key)) e
ASOF LEFT JOIN readings r ON e.meeting_key = r.meeting_key AND e.instant >= r.instant
