WITH RECURSIVE days AS MATERIALIZED (
    SELECT ticker, {'day': report_date, 'price': close_price} AS today,
           row_number() OVER (PARTITION BY ticker ORDER BY report_date) AS day_no
    FROM (${daily_closes})
),
walk AS (
    SELECT ticker, day_no, false AS turned, true AS rising, today AS extreme, today AS former
    FROM days
    WHERE day_no = 1
    UNION ALL
    SELECT days.ticker, days.day_no,
           if(rising, today.price <= 0.9 * extreme.price, today.price >= 1.1 * extreme.price) AS turns,
           rising <> turns,
           if(turns OR if(rising, today.price > extreme.price, today.price < extreme.price), today, extreme),
           extreme
    FROM walk
    JOIN days ON days.ticker = walk.ticker AND days.day_no = walk.day_no + 1
)
SELECT ticker, former.day AS report_date, if(rising, 'trough', 'peak') AS kind,
       former.price AS close_price, extreme.day AS confirmed_on
FROM walk
WHERE turned
