SELECT *, bar_time::DATE AS report_date, ${as_price(close)} AS close_price
FROM vendor_bars
WHERE bar_time IS NOT NULL AND close BETWEEN 0.005 AND 1e9 AND ${as_price(close)} IS NOT NULL
