WITH last_days AS (
    SELECT ticker AS symbol, max(report_date) AS last_date
    FROM (${raw_with_day})
    WHERE report_date < '2024-06-30'
    GROUP BY ticker
),
lags AS (
    SELECT symbol, last_date,
           CASE WHEN last_date IS NOT NULL AND exchange_code IS NOT NULL THEN (
               SELECT count(*)
               FROM trading_calendar
               WHERE exchange_code = listings.exchange_code
                 AND session_date > last_date AND session_date < '2024-06-30'
                 AND (delisted_on IS NULL OR session_date <= delisted_on)
           ) END AS sessions_behind
    FROM (${watched_symbols})
    LEFT JOIN last_days USING (symbol)
    LEFT JOIN listings USING (symbol)
)
SELECT *,
       CASE WHEN last_date IS NULL THEN 'no_history' WHEN sessions_behind IS NULL THEN 'unknown'
            WHEN sessions_behind = 0 THEN 'fresh' ELSE 'stale' END AS status
FROM lags
