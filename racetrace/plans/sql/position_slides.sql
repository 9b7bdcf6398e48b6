WITH marked AS (
    SELECT *, position > from_position AS is_loss,
           lag(position > from_position) OVER (PARTITION BY session_key, driver_number ORDER BY instant)
               AND instant - since <= INTERVAL 30 SECONDS AS continues
    FROM race_steps
),
losses AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY session_key, driver_number ORDER BY instant) AS slide
    FROM marked WHERE is_loss
)
SELECT session_key, driver_number, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS losses,
       first(from_position ORDER BY instant) AS from_position, last(position ORDER BY instant) AS to_position
FROM losses
GROUP BY session_key, driver_number, slide
HAVING count(*) >= 3
