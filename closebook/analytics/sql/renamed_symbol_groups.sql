WITH RECURSIVE bars AS MATERIALIZED (
    SELECT DISTINCT ticker, report_date, open, high, low, close, volume
    FROM (${raw_with_day})
    WHERE report_date IS NOT NULL
      AND COLUMNS('open|high|low|close|volume') > 0
      AND isfinite(COLUMNS('open|high|low|close|volume'))
),
tickers AS (SELECT ticker, max(report_date) AS last_date FROM bars GROUP BY ticker),
links AS MATERIALIZED (
    SELECT a.ticker, b.ticker AS other
    FROM bars a
    JOIN bars b USING (report_date, open, high, low, close, volume)
    GROUP BY a.ticker, b.ticker
    HAVING count(DISTINCT report_date) >= 20
),
reach AS (
    SELECT ticker, last_date, ticker AS member FROM tickers
    UNION
    SELECT reach.ticker, last_date, other FROM reach JOIN links ON links.ticker = member
)
SELECT reach.ticker, reach.last_date,
       first(member ORDER BY tickers.last_date DESC, member) AS current_ticker, count(*) AS group_size
FROM reach
JOIN tickers ON tickers.ticker = member
GROUP BY reach.ticker, reach.last_date
