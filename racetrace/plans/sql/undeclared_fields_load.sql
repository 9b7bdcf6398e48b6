WITH RECURSIVE declared AS (
    SELECT 'meetings' AS resource, column_name AS name FROM (DESCRIBE meetings)
    UNION ALL SELECT 'sessions', column_name FROM (DESCRIBE sessions)
    UNION ALL SELECT 'position', column_name FROM (DESCRIBE positions) WHERE column_name != 'src_seq'
    UNION ALL SELECT 'weather', column_name FROM (DESCRIBE weather) WHERE column_name != 'src_seq'
),
members AS (
    SELECT base_url, request, src_seq, record, '/' || replace(replace(name, '~', '~0'), '/', '~1') AS path
    FROM (
        SELECT base_url, request, resource, src_seq, record, unnest(json_keys(record)) AS name
        FROM (SELECT DISTINCT resource, response_id FROM crawl SEMI JOIN ready_feeds USING (base_url))
        JOIN answered USING (response_id)
    ) ANTI JOIN declared USING (resource, name)
    UNION
    SELECT base_url, request, src_seq, record, path || '/' || replace(replace(name, '~', '~0'), '/', '~1')
    FROM members,
         unnest(json_keys(record, path) || range(json_array_length(record, path)::BIGINT)::VARCHAR[]) AS inside(name)
)
SELECT base_url, request, src_seq, path, IF(kind = 'VARCHAR', content, NULL) AS text_value,
       IF(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), content, NULL)::DOUBLE AS number_value,
       IF(kind = 'BOOLEAN', content, NULL)::BOOLEAN AS bool_value
FROM (SELECT *, json_type(record, path) AS kind, record ->> path AS content FROM members)
WHERE kind NOT IN ('NULL', 'ARRAY', 'OBJECT')
