SELECT DISTINCT symbol, bar_time::DATE AS report_date, open, high, low, close, volume
FROM vendor_bars
WHERE bar_time IS NOT NULL
