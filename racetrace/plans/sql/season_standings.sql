SELECT *, rank() OVER (PARTITION BY year ORDER BY wins DESC, podiums DESC) AS rank
FROM (
    SELECT year, driver_key, count(*) AS races, count(*) FILTER (finish_position = 1) AS wins,
           count(*) FILTER (finish_position BETWEEN 1 AND 3) AS podiums, avg(finish_position) AS mean_finish
    FROM personal_finishes WHERE year IS NOT NULL GROUP BY ALL
)
