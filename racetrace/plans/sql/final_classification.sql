SELECT session_key, driver_number, first(position ORDER BY instant) AS start_position,
       last(position ORDER BY instant) AS finish_position, start_position - finish_position AS places_gained,
       min(position) AS best_position, max(position) AS worst_position,
       count(*) FILTER (position != from_position) AS moves
FROM race_steps
GROUP BY session_key, driver_number
