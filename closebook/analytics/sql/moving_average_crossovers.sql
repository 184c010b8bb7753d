WITH sided AS (
    SELECT *, if(short_cents * long_rows > long_cents * short_rows, 'up', 'down') AS direction
    FROM (${closes_with_frames})
    WHERE short_cents * long_rows <> long_cents * short_rows
),
crossings AS (
    FROM sided QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY report_date)
)
SELECT ticker, report_date, direction, close_price,
       short_cents / short_rows / 100 AS short_mean, long_cents / long_rows / 100 AS long_mean,
       lead(cents) OVER (PARTITION BY ticker ORDER BY report_date) / cents - 1 AS return_to_next
FROM crossings
