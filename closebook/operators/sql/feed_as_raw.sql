SELECT strftime(bar_time, '%Y-%m-%d') AS date, open, high, low, close, volume::DOUBLE AS volume,
       symbol AS ticker, bar_time::DATE AS report_date, load_id, fetched_at
FROM vendor_bars
