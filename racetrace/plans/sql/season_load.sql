SELECT base_url, IF(is_ready, 'ready', 'error') AS load_status,
       sum(IF(is_ready AND resource = 'meetings', records, 0))::BIGINT AS meeting_rows,
       sum(IF(is_ready AND resource = 'sessions', records, 0))::BIGINT AS session_rows,
       sum(IF(is_ready AND resource = 'position', records, 0))::BIGINT AS position_rows,
       sum(IF(is_ready AND resource = 'weather', records, 0))::BIGINT AS weather_rows
FROM (SELECT *, base_url IN (SELECT base_url FROM ready_feeds) AS is_ready FROM crawl)
GROUP BY base_url, is_ready
