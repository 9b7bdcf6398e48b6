SELECT session_key, driver_number, row_number() OVER own AS stint_no, position, instant AS valid_from,
       lead(instant) OVER own AS valid_to
FROM steps
WHERE position IS DISTINCT FROM from_position
WINDOW own AS (PARTITION BY session_key, driver_number ORDER BY instant)
