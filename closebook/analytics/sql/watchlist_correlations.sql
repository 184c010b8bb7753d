WITH members AS (${list_members}),
returns AS (${daily_returns}),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS list_count
    FROM members a
    JOIN members b ON a.list_id = b.list_id AND a.ticker < b.ticker
    GROUP BY ALL
)
SELECT ticker_a, ticker_b, list_count, count(*) AS day_count,
       CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM pairs
JOIN returns a ON a.ticker = ticker_a
JOIN returns b ON b.ticker = ticker_b AND b.report_date = a.report_date
GROUP BY ticker_a, ticker_b, list_count
HAVING day_count >= 30
