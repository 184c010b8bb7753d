SELECT ticker, report_date, centred / sqrt(sum(centred * centred) OVER (PARTITION BY ticker)) AS value
FROM (
    SELECT ticker, report_date, change - avg(change) OVER history AS centred
    FROM (SELECT *, greatest(-0.2, least(0.2, daily_return)) AS change FROM (${daily_returns}))
    WINDOW history AS (PARTITION BY ticker)
    QUALIFY count(*) OVER history >= 100 AND min(change) OVER history < max(change) OVER history
)
