SELECT ticker, report_date, close_price,
       max(close_price) OVER lookback AS prior_high,
       (max({'cents': cents, 'day': report_date}) OVER lookback).day AS high_date,
       min(close_price) OVER lookback AS prior_low,
       (close_price > prior_high) IS TRUE AS new_high,
       (close_price < prior_low) IS TRUE AS new_low
FROM (${daily_closes})
WINDOW lookback AS (
    PARTITION BY ticker ORDER BY report_date
    RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
