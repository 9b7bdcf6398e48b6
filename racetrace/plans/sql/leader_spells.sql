WITH claims AS (
    SELECT session_key, instant, min(driver_number) AS driver_number FROM race_steps WHERE position = 1 GROUP BY ALL
),
takeovers AS (
    SELECT * FROM claims
    QUALIFY driver_number IS DISTINCT FROM lag(driver_number) OVER (PARTITION BY session_key ORDER BY instant)
)
SELECT session_key, row_number() OVER race AS spell_no, driver_number, instant AS led_from,
       coalesce(lead(instant) OVER race, last_change) AS led_until
FROM takeovers JOIN (SELECT session_key, max(instant) AS last_change FROM changes GROUP BY ALL) USING (session_key)
WINDOW race AS (PARTITION BY session_key ORDER BY instant)
