WITH stored_facts AS (
    SELECT session_key, driver_number, position, instant AS datetime
    FROM timed SEMI JOIN refetched_sessions USING (session_key)
),
fetched_facts AS (
    SELECT session_key, driver_number, position, instant AS datetime
    FROM refetched SEMI JOIN positions USING (session_key)
)
SELECT *, 'added' AS change FROM (FROM fetched_facts EXCEPT FROM stored_facts)
UNION ALL
SELECT *, 'removed' FROM (FROM stored_facts EXCEPT FROM fetched_facts)
