WITH compared AS (
    SELECT *, median(cents) OVER around AS median_cents, count(*) OVER around AS neighbours
    FROM (${daily_closes})
    WINDOW around AS (
        PARTITION BY ticker ORDER BY report_date
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT ticker, report_date, close_price, median_cents / 100 AS neighbour_median,
       cents / median_cents AS ratio
FROM compared
WHERE neighbours >= 4 AND (cents > 3 * median_cents OR 3 * cents < median_cents)
