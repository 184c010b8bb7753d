WITH current_bars AS (
    FROM (${feed_closes})
    WHERE report_date BETWEEN '2023-07-01' AND '2024-06-30'
    QUALIFY load_id = max(load_id) OVER (PARTITION BY symbol, report_date)
),
days AS (
    SELECT symbol, report_date, max(close_price) AS day_close,
           max(dividends) FILTER (isfinite(dividends) AND dividends > 0) AS paid
    FROM current_bars
    GROUP BY symbol, report_date
)
SELECT symbol, count(paid) AS payment_count, coalesce(sum(paid), 0) AS dividend_total,
       arg_max(day_close, report_date) AS close_price, dividend_total / close_price AS trailing_yield
FROM days
GROUP BY symbol
