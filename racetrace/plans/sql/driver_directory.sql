WITH entries AS (
    SELECT *, count(name) OVER (PARTITION BY driver_key, name) AS uses
    FROM (SELECT DISTINCT *, nullif(trim(full_name, ' '), '') AS name FROM drivers WHERE driver_key IS NOT NULL)
)
SELECT driver_key, first(name ORDER BY uses DESC, name) AS full_name, count(DISTINCT name) AS spellings,
       count(DISTINCT session_key) AS sessions,
       array_to_string(list_sort(list(DISTINCT driver_number)), ',') AS numbers
FROM entries
GROUP BY driver_key
