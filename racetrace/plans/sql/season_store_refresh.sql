WITH stored AS (
    SELECT table_name, group_key, count(*) AS row_count, max($instant(date)) AS latest_at
    FROM (
        SELECT 'meetings' AS table_name, meeting_key AS group_key, date_start AS date FROM meetings
        UNION ALL SELECT 'sessions', meeting_key, date_end FROM sessions
        UNION ALL SELECT 'positions', session_key, date FROM positions
        UNION ALL SELECT 'weather', meeting_key, date FROM weather
    )
    GROUP BY ALL
),
fetched AS (
    SELECT table_name, group_key, response_id, count(*) AS row_count, max($instant(date)) AS latest_at
    FROM (
        SELECT replace(resource, 'position', 'positions') AS table_name, response_id,
               IF(resource = 'meetings', $integer(meeting_key), split_part(request, '=', 2)::BIGINT) AS group_key,
               CASE resource WHEN 'meetings' THEN $text(date_start) WHEN 'sessions' THEN $text(date_end)
                             ELSE $text(date) END AS date
        FROM (SELECT DISTINCT resource, response_id FROM crawl SEMI JOIN ready_feeds USING (base_url))
        JOIN answered USING (response_id)
    )
    GROUP BY table_name, group_key, response_id
    QUALIFY response_id = max(response_id) OVER (PARTITION BY table_name, group_key)
)
SELECT table_name, group_key, IF(response_id IS NULL, 'stored', 'fetched') AS origin,
       coalesce(s.row_count, 0) AS rows_before, coalesce(f.row_count, s.row_count) AS rows_after,
       IF(response_id IS NULL, s.latest_at, f.latest_at) AS latest_at
FROM stored s FULL JOIN fetched f USING (table_name, group_key)
