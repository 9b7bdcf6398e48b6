SELECT *, held_us / nullif(sum(held_us) OVER (PARTITION BY session_key, driver_number), 0) AS share
FROM (
    SELECT session_key, driver_number, position,
           sum(epoch_us(coalesce(next_instant, last_change)) - epoch_us(instant))::BIGINT AS held_us
    FROM (SELECT *, max(instant) OVER (PARTITION BY session_key) AS last_change FROM race_steps)
    GROUP BY ALL
)
