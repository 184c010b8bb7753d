SELECT date, open, high, low, close, volume, ticker, load_id
FROM (${feed_as_raw})
WHERE ticker IN (${watched_symbols}) AND report_date BETWEEN DATE '2023-02-16' AND DATE '2024-06-29'
QUALIFY load_id = max(load_id) OVER (PARTITION BY ticker, report_date)
