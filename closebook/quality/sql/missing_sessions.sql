WITH days AS (SELECT DISTINCT ticker, report_date FROM (${raw_with_day})),
spans AS (SELECT ticker, min(report_date) AS first_day, max(report_date) AS last_day FROM days GROUP BY ticker),
sessions AS (
    SELECT spans.ticker, session_date, days.ticker IS NULL AS is_missing,
           count(days.ticker) OVER (PARTITION BY spans.ticker ORDER BY session_date) AS present_so_far
    FROM spans
    JOIN listings ON symbol = spans.ticker
    JOIN trading_calendar USING (exchange_code)
    LEFT JOIN days ON days.ticker = spans.ticker AND report_date = session_date
    WHERE session_date BETWEEN first_day AND last_day
)
SELECT ticker, min(session_date) AS first_missing, max(session_date) AS last_missing,
       count(*) AS session_count
FROM sessions
WHERE is_missing
GROUP BY ticker, present_so_far
