WITH variants AS (
    SELECT ticker, report_date, open, high, low, close, volume, count(*) AS rows
    FROM (${raw_with_day})
    WHERE report_date IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, report_date, open, high, low, close, volume,
       (sum(variants.rows) OVER same_day)::BIGINT AS copies, count(*) OVER same_day AS variants
FROM variants
WINDOW same_day AS (PARTITION BY ticker, report_date)
QUALIFY 1 = row_number() OVER (same_day ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC)
