WITH returns AS (
    SELECT ticker, report_date, close_price,
           cents / lag(cents) OVER in_order - 1 AS daily_return,
           cents / first_value(cents) OVER in_order - 1 AS cumulative_return
    FROM (${daily_closes})
    WINDOW in_order AS (PARTITION BY ticker ORDER BY report_date)
)
SELECT *,
       sqrt(252) * stddev_samp(daily_return) OVER (
           PARTITION BY ticker ORDER BY report_date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING
       ) AS volatility
FROM returns
