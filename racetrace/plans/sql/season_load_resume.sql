SELECT DISTINCT base_url, request, resource, IF(response_id IS NULL, 'failed', 'done') AS state, response_id, records
FROM crawl
WHERE request IS NOT NULL
