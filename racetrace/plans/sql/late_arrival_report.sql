SELECT session_key, count(*) AS records, count(*) FILTER (delay > 0) AS late_records,
       count(*) FILTER (delay > 60000000) AS late_over_minute, max(delay) AS max_delay_us
FROM (
    SELECT *, epoch_us(max(instant) OVER (PARTITION BY session_key ORDER BY src_seq)) - epoch_us(instant) AS delay
    FROM (SELECT DISTINCT * FROM timed WHERE instant IS NOT NULL)
)
GROUP BY ALL
