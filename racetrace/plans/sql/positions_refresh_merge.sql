SELECT *, 'stored' AS origin FROM positions ANTI JOIN refetched USING (session_key)
UNION ALL BY NAME
SELECT * EXCLUDE (instant), 'fetched' AS origin FROM refetched
