WITH objects AS (
    SELECT *, split_part(request, '?', 1) AS resource, count(*) OVER (PARTITION BY resource) AS all_records
    FROM elements WHERE json_type(record) = 'OBJECT'
),
fields AS (
    SELECT resource, base_url, all_records, entry.key AS field, last(entry.type ORDER BY entry.id) AS found
    FROM objects, json_each(record) entry
    GROUP BY resource, base_url, all_records, field, response_id, src_seq
)
SELECT resource, field,
       CASE WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN found = 'VARCHAR' THEN 'string'
            ELSE lower(found) END AS json_type,
       count(*) AS records, count(DISTINCT base_url) AS feeds, max(lacking) AS absent
FROM (SELECT *, all_records - count(*) OVER (PARTITION BY resource, field) AS lacking FROM fields)
GROUP BY ALL
