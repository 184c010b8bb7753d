WITH days AS (
    SELECT symbol, report_date, first(close_price ORDER BY load_id DESC, close_price DESC) AS close_price
    FROM (${feed_closes})
    GROUP BY symbol, report_date
)
SELECT *,
       (close_price - lag(close_price) OVER in_order)::DECIMAL(19, 2) AS close_price__dod_delta,
       avg(close_price) OVER (in_order ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
           AS close_price__avg_prev20days,
       avg(close_price) OVER (in_order ROWS BETWEEN 51 PRECEDING AND 1 PRECEDING)
           AS close_price__avg_prev50days
FROM days
WINDOW in_order AS (PARTITION BY symbol ORDER BY report_date)
QUALIFY report_date = max(report_date) OVER (PARTITION BY symbol)
