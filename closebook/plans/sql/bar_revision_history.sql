WITH load_closes AS (
    SELECT symbol, report_date, load_id, max(close_price) AS close_price FROM (${feed_closes}) GROUP BY ALL
),
stretches AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol, report_date ORDER BY load_id)
           - row_number() OVER (PARTITION BY symbol, report_date, close_price ORDER BY load_id) AS stretch
    FROM load_closes
)
SELECT symbol, report_date, row_number() OVER versions AS version_no, close_price,
       min(load_id) AS from_load_id, lead(min(load_id)) OVER versions AS to_load_id,
       count(*) AS load_count
FROM stretches
GROUP BY symbol, report_date, close_price, stretch
WINDOW versions AS (PARTITION BY symbol, report_date ORDER BY min(load_id))
