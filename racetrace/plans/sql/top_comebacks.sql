SELECT year,
       row_number() OVER (
           PARTITION BY year ORDER BY start_position - finish_position DESC, finish_position, session_key, driver_number
       ) AS rank,
       session_key, driver_number, start_position, finish_position, start_position - finish_position AS places_gained
FROM race_results
WHERE year IS NOT NULL AND start_position > finish_position
QUALIFY rank <= 10
