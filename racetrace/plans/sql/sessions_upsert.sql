WITH incoming AS (
    SELECT $integer(session_key) AS session_key, $integer(meeting_key) AS meeting_key,
           $text(session_name) AS session_name, $text(session_type) AS session_type, $integer(year) AS year,
           $text(date_start) AS date_start, $text(date_end) AS date_end, $text(location) AS location,
           $integer(circuit_key) AS circuit_key, $text(circuit_short_name) AS circuit_short_name,
           $integer(country_key) AS country_key, $text(country_code) AS country_code,
           $text(country_name) AS country_name, $text(gmt_offset) AS gmt_offset
    FROM elements
    WHERE starts_with(request, 'sessions?') AND session_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY response_id DESC, src_seq DESC) = 1
)
SELECT session_key, meeting_key, session_name, session_type, year, date_start, date_end, action
FROM (
    SELECT DISTINCT *, 'kept' AS action FROM sessions ANTI JOIN incoming USING (session_key)
    UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN sessions USING (session_key)
    UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM sessions)
    UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM sessions) SEMI JOIN sessions USING (session_key)
)
