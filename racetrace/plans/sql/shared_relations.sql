WITH
timed AS (SELECT *, $instant(date) AS instant FROM positions),
timed_weather AS (SELECT *, $instant(date) AS instant FROM weather),
distinct_sessions AS (
    SELECT DISTINCT *, $instant(date_start) AS starts, $instant(date_end) AS ends FROM sessions
),
races AS (SELECT * FROM distinct_sessions WHERE session_name = 'Race'),
flat AS (
    SELECT m.location, s.session_name, m.meeting_key, s.session_key, p.driver_number, p.position,
           p.instant AS datetime, p.date, p.src_seq, m.year
    FROM meetings m
    JOIN sessions s ON s.meeting_key = m.meeting_key
    JOIN timed p ON p.session_key = s.session_key
),
stored_columns AS (
    SELECT table_name, column_name, lower(replace(facts[1], 'VARCHAR', 'string')) AS data_type,
           facts[2] AS row_count, facts[3] AS non_null
    FROM (
        SELECT 'meetings' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) FROM meetings
        UNION ALL BY NAME
        SELECT 'sessions' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) FROM sessions
        UNION ALL BY NAME
        SELECT 'positions' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) FROM positions
        UNION ALL BY NAME
        SELECT 'weather' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) FROM weather
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),

-- Every session's events, starters and timeline.
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY session_key ORDER BY instant NULLS FIRST) AS event_no FROM timed
),
axis AS (SELECT DISTINCT session_key, event_no, instant FROM numbered),
starters AS (
    SELECT DISTINCT session_key, driver_number FROM numbered WHERE event_no = 1 AND driver_number IS NOT NULL
),
reports AS (
    SELECT session_key, event_no, driver_number, first(position ORDER BY src_seq) AS position,
           min(src_seq) AS src_seq, count(*) AS candidates
    FROM numbered JOIN starters USING (session_key, driver_number)
    WHERE event_no = 1 OR position IS NOT NULL
    GROUP BY ALL
),
grid AS (SELECT session_key, event_no, driver_number FROM axis JOIN starters USING (session_key)),
timeline AS (
    SELECT g.*, r.position
    FROM grid g
    ASOF JOIN reports r
      ON g.session_key = r.session_key AND g.driver_number = r.driver_number AND g.event_no >= r.event_no
),
colors AS (SELECT list(color ORDER BY slot) AS in_order FROM palette),
starter_colors AS (
    SELECT session_key, driver_number,
           in_order[(row_number() OVER (PARTITION BY session_key ORDER BY driver_number) - 1) % len(in_order) + 1]
               AS color
    FROM starters, colors
),

-- The default location's races as one log.
home_race AS (
    SELECT *, dense_rank() OVER (ORDER BY datetime NULLS FIRST) AS event_no
    FROM flat WHERE session_name = 'Race' AND location = 'Port Avelune'
),
home_timeline AS (
    SELECT g.*, r.position
    FROM (
        SELECT *
        FROM (SELECT DISTINCT event_no FROM home_race),
             (SELECT DISTINCT driver_number FROM home_race WHERE event_no = 1 AND driver_number IS NOT NULL)
    ) g
    ASOF JOIN (
        SELECT event_no, driver_number, first(position ORDER BY session_key, src_seq) AS position
        FROM home_race WHERE event_no = 1 OR position IS NOT NULL GROUP BY ALL
    ) r ON g.driver_number = r.driver_number AND g.event_no >= r.event_no
),

-- Changes and what follows from them.
changes AS (
    SELECT session_key, driver_number, instant, first(position ORDER BY src_seq) AS position,
           min(src_seq) AS src_seq
    FROM timed WHERE driver_number IS NOT NULL AND position IS NOT NULL AND instant IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(position) OVER own AS from_position, lag(instant) OVER own AS since,
           lead(instant) OVER own AS next_instant
    FROM changes WINDOW own AS (PARTITION BY session_key, driver_number ORDER BY instant)
),
race_steps AS (SELECT * FROM steps SEMI JOIN races USING (session_key)),
results AS (
    SELECT session_key, driver_number, first(position ORDER BY instant) AS start_position,
           last(position ORDER BY instant) AS finish_position, count(*) AS changes
    FROM changes GROUP BY ALL
),
race_results AS (SELECT results.*, year FROM results JOIN races USING (session_key)),
personal_finishes AS (
    SELECT session_key, year, driver_key, finish_position
    FROM race_results
    JOIN (
        SELECT session_key, driver_key, min(driver_number) AS driver_number
        FROM drivers WHERE driver_key IS NOT NULL GROUP BY ALL
    ) USING (session_key, driver_number)
),
finishers AS (SELECT DISTINCT * FROM drivers JOIN results USING (session_key, driver_number)),
duels AS (
    SELECT session_name, a.driver_key AS driver_a, b.driver_key AS driver_b,
           a.finish_position AS finish_a, b.finish_position AS finish_b
    FROM finishers a JOIN finishers b USING (session_key, team_name) JOIN distinct_sessions USING (session_key)
    WHERE a.driver_key < b.driver_key
),
passes AS (
    SELECT session_key, instant AS datetime, a.driver_number AS passer, b.driver_number AS passed,
           a.from_position, a.position AS to_position
    FROM race_steps a JOIN race_steps b USING (session_key, instant)
    WHERE a.from_position > b.from_position AND a.position < b.position
),
spans AS (
    SELECT session_key, (epoch_us(instant) - epoch_us(starts)) * 10 // (epoch_us(ends) - epoch_us(starts)) AS span
    FROM changes JOIN races USING (session_key) WHERE instant >= starts AND instant < ends
),
readings AS (
    SELECT * FROM timed_weather WHERE instant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meeting_key, instant ORDER BY src_seq) = 1
),

-- The call log.
calls AS (
    SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS is_good
    FROM api_responses
),
good_calls AS (
    SELECT response_id, base_url, request, json_extract(CASE WHEN is_good THEN body END, '$[*]') AS records,
           response_id = max(response_id) OVER (PARTITION BY base_url, request) AS is_answer
    FROM calls WHERE is_good
),
elements AS (
    SELECT * EXCLUDE (records), generate_subscripts(records, 1) - 1 AS src_seq, unnest(records) AS record
    FROM good_calls
),
answered AS (SELECT * FROM elements WHERE is_answer),
position_records AS (
    SELECT *, $instant(date) AS instant
    FROM (
        SELECT * EXCLUDE (record), $integer(session_key) AS session_key, $integer(meeting_key) AS meeting_key,
               $integer(driver_number) AS driver_number, $integer(position) AS position, $text(date) AS date
        FROM elements WHERE starts_with(request, 'position?')
    )
),
weather_records AS (
    SELECT is_answer, json_type(record) = 'OBJECT' AS is_object, $integer(meeting_key) AS meeting_key,
           $text(date) AS date, $number(temperature) AS temperature, $text(condition) AS condition,
           $number(humidity) AS humidity, $number(wind_speed) AS wind_speed, $number(pressure) AS pressure,
           coalesce($text(wind_direction), ($integer(wind_direction))::VARCHAR) AS wind_direction
    FROM elements WHERE starts_with(request, 'weather?')
),
refetched_sessions AS (
    SELECT try_cast(regexp_extract(request, '^position\?session_key=(0|-?[1-9]\d*)$', 1) AS BIGINT) AS session_key,
           max(response_id) AS response_id
    FROM good_calls GROUP BY ALL HAVING session_key IS NOT NULL
),
refetched AS (
    SELECT s.session_key, meeting_key, driver_number, position, date, src_seq, instant
    FROM refetched_sessions s JOIN position_records USING (response_id)
),

-- The crawl of 2023.
listed_meetings AS (
    SELECT base_url, $integer(meeting_key) AS meeting_key FROM answered WHERE request = 'meetings?year=2023'
),
listed_sessions AS (
    SELECT m.*, $integer(session_key) AS session_key, $text(session_name) AS session_name
    FROM listed_meetings m
    JOIN answered a ON a.base_url = m.base_url AND a.request = 'sessions?meeting_key=' || m.meeting_key
),
listed_positions AS (
    SELECT s.*, src_seq, driver_number, position, date, instant
    FROM listed_sessions s
    JOIN position_records p
      ON is_answer AND p.base_url = s.base_url AND p.request = 'position?session_key=' || s.session_key
),
crawl AS (
    SELECT base_url, request, resource, response_id, len(records) AS records
    FROM (
        SELECT DISTINCT base_url, 'meetings' AS resource, 'meetings?year=2023' AS request FROM api_responses
        UNION ALL SELECT base_url, 'sessions', 'sessions?meeting_key=' || meeting_key FROM listed_meetings
        UNION ALL SELECT base_url, 'weather', 'weather?meeting_key=' || meeting_key FROM listed_meetings
        UNION ALL SELECT base_url, 'position', 'position?session_key=' || session_key FROM listed_sessions
    )
    LEFT JOIN (SELECT * FROM good_calls WHERE is_answer) USING (base_url, request)
),
ready_feeds AS (SELECT base_url FROM crawl GROUP BY ALL HAVING count(response_id) = count(*)),

-- The flat table once that crawl has replaced the meetings and sessions for which it has records.
replacements AS (
    SELECT resource, record,
           IF(resource = 'meetings', $integer(meeting_key), try_cast(split_part(request, '=', 2) AS BIGINT)) AS key
    FROM (SELECT DISTINCT resource, response_id FROM crawl SEMI JOIN ready_feeds USING (base_url))
    JOIN answered USING (response_id)
    QUALIFY response_id = max(response_id) OVER (PARTITION BY resource, key)
),
refreshed_flat AS (
    SELECT location, session_name, meeting_key, session_key, driver_number, position, $instant(date) AS datetime
    FROM (
        SELECT meeting_key, location
        FROM meetings ANTI JOIN replacements ON resource = 'meetings' AND key = meeting_key
        UNION ALL SELECT key, $text(location) FROM replacements WHERE resource = 'meetings'
    )
    JOIN (
        SELECT meeting_key, session_key, session_name
        FROM sessions ANTI JOIN replacements ON resource = 'sessions' AND key = meeting_key
        UNION ALL SELECT key, $integer(session_key), $text(session_name) FROM replacements WHERE resource = 'sessions'
    ) USING (meeting_key)
    JOIN (
        SELECT session_key, driver_number, position, date
        FROM positions ANTI JOIN replacements ON resource = 'position' AND key = session_key
        UNION ALL
        SELECT key, $integer(driver_number), $integer(position), $text(date)
        FROM replacements WHERE resource = 'position'
    ) USING (session_key)
)
