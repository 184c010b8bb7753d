WITH stated AS (
    SELECT symbol, bar_time::DATE AS split_date, stock_splits
    FROM vendor_bars
    WHERE stock_splits IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol, split_date ORDER BY load_id DESC, stock_splits DESC)
),
splits AS (FROM stated WHERE stock_splits BETWEEN 0.001 AND 1000),
closes AS (
    SELECT *, least(report_date + 500, max(report_date) OVER (PARTITION BY ticker)) AS last_reload
    FROM (${daily_closes})
)
SELECT ticker, report_date, close_price, coalesce(product(stock_splits), 1) AS split_factor,
       close_price / split_factor AS adjusted_close
FROM closes
LEFT JOIN splits ON symbol = ticker AND split_date > last_reload
GROUP BY ticker, report_date, close_price
