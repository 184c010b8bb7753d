SELECT ticker, report_date, price_field, price,
       (price - lag(price) OVER in_order)::DECIMAL(19, 2) AS delta,
       avg(price) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS mean_5,
       avg(price) OVER (in_order ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS mean_21,
       avg(price) OVER (in_order ROWS BETWEEN 51 PRECEDING AND 1 PRECEDING) AS mean_51,
       avg(price) OVER (in_order ROWS BETWEEN 201 PRECEDING AND 1 PRECEDING) AS mean_201
FROM (${daily_bars}) UNPIVOT (price FOR price_field IN (open, high, low, close))
WINDOW in_order AS (PARTITION BY ticker, price_field ORDER BY report_date)
