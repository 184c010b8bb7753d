WITH stored_days AS (
    SELECT ticker, report_date, max(${as_price(close)}) AS price FROM (${raw_with_day}) GROUP BY ALL
),
held AS (
    SELECT load_id, report_date, price, true AS present
    FROM feed_loads
    JOIN stored_days ON ticker = symbol AND report_date BETWEEN start_date AND end_date
),
offered AS (
    SELECT load_id, bar_time::DATE AS report_date, max(${as_price(close)}) AS price, true AS present
    FROM feed_loads
    JOIN vendor_bars USING (load_id, symbol)
    WHERE bar_time::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
),
effects AS (
    SELECT load_id,
           CASE WHEN held.present IS NULL THEN 'added'
                WHEN offered.present IS NULL THEN 'dropped'
                WHEN held.price IS DISTINCT FROM offered.price THEN 'changed'
                ELSE 'same' END AS effect
    FROM held
    FULL JOIN offered USING (load_id, report_date)
)
SELECT load_id, symbol,
       count(*) FILTER (effect = 'added') AS days_added,
       count(*) FILTER (effect = 'dropped') AS days_dropped,
       count(*) FILTER (effect = 'changed') AS days_changed,
       count(*) FILTER (effect = 'same') AS days_same
FROM feed_loads
LEFT JOIN effects USING (load_id)
GROUP BY load_id, symbol
