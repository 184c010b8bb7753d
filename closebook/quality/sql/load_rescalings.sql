WITH delivered AS (
    SELECT load_id, symbol, start_date, report_date, (max(close_price) * 100)::BIGINT AS new_cents
    FROM (${feed_closes})
    JOIN feed_loads USING (load_id, symbol)
    WHERE report_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
stored AS (
    SELECT ticker AS symbol, report_date, cents,
           min(report_date) OVER (PARTITION BY ticker) AS first_stored
    FROM (${daily_closes})
)
SELECT load_id, symbol, count(*) AS common_days, median(new_cents / cents) AS ratio,
       if(min(first_stored) < min(start_date), min(report_date), NULL) AS seam_date
FROM delivered
JOIN stored USING (symbol, report_date)
GROUP BY load_id, symbol
HAVING common_days >= 20 AND abs(ratio - 1) > 0.001
