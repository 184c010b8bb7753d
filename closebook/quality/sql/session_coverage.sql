WITH days AS (
    SELECT DISTINCT exchange_code, ticker, report_date, delisted_on
    FROM (${raw_with_day})
    JOIN listings ON symbol = ticker
    WHERE report_date IS NOT NULL AND exchange_code IS NOT NULL
),
spans AS (
    SELECT exchange_code, ticker, min(report_date) AS first_day,
           greatest(max(report_date), least(min(delisted_on), DATE '2024-06-29')) AS last_day
    FROM days
    GROUP BY ALL
),
dates AS (
    SELECT exchange_code, report_date, bool_or(is_session) AS is_session,
           count(*) FILTER (NOT is_session) AS present_tickers
    FROM (
        SELECT exchange_code, report_date, false AS is_session FROM days
        UNION ALL
        SELECT exchange_code, session_date, true FROM trading_calendar
    )
    GROUP BY exchange_code, report_date
)
SELECT dates.*, count(*) AS active_tickers
FROM dates
JOIN spans ON spans.exchange_code = dates.exchange_code AND report_date BETWEEN first_day AND last_day
GROUP BY ALL
