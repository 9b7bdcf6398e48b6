WITH classes AS (
    SELECT session_key,
           CASE WHEN bool_or(lower(trim(condition, ' ')) = 'rain') THEN 'wet'
                WHEN count(instant) = 0 THEN 'unknown'
                ELSE 'dry' END AS weather_class
    FROM races LEFT JOIN timed_weather w ON w.meeting_key = races.meeting_key AND instant BETWEEN starts AND ends
    GROUP BY session_key
),
per_race AS (
    SELECT session_key, sum(changes) AS changes, count(*) AS cars, sum(abs(start_position - finish_position)) AS shift
    FROM race_results GROUP BY ALL
)
SELECT weather_class, count(*) AS races, median(changes::DOUBLE) AS median_changes, sum(shift) / sum(cars) AS mean_shift
FROM per_race JOIN classes USING (session_key)
GROUP BY ALL
