WITH recent AS (
    FROM (${daily_closes}) QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC) <= 21
),
baselines AS (
    SELECT ticker AS symbol, max(report_date) AS last_day, sum(close_price) AS total, count(*) AS days,
           avg(close_price) AS baseline
    FROM recent
    GROUP BY ticker
)
SELECT DISTINCT symbol, report_date,
       CASE WHEN 10 * close_price * days >= 11 * total THEN 'up'
            WHEN 10 * close_price * days <= 9 * total THEN 'down' END AS direction,
       baseline
FROM (${feed_closes})
JOIN baselines USING (symbol)
WHERE report_date > last_day AND direction IS NOT NULL
