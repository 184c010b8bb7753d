WITH sessions AS MATERIALIZED (
    FROM trading_calendar WHERE time_zone IN (SELECT name FROM pg_timezone_names())
),
bars AS (
    SELECT load_id, symbol, session_date AS report_date,
           epoch_us(timezone(time_zone, closes_at)) - epoch_us(fetched_at) AS micros_early,
           bool_or(micros_early <= 0) OVER (PARTITION BY symbol, session_date) AS settled
    FROM vendor_bars
    JOIN listings USING (symbol)
    JOIN sessions ON sessions.exchange_code = listings.exchange_code AND session_date = bar_time::DATE
)
SELECT load_id, symbol, report_date, max(micros_early) // 1000000 AS seconds_early, settled
FROM bars
WHERE micros_early > 0
GROUP BY ALL
