SELECT ticker, report_date,
       max(${as_price(open)}) AS open, max(${as_price(high)}) AS high,
       max(${as_price(low)}) AS low, max(${as_price(close)}) AS close, max(volume) AS volume
FROM (${raw_with_day})
WHERE report_date IS NOT NULL
  -- Parquet statistics leave out NaN, and a range test that they seem to settle is skipped.
  AND concat(open, high, low, close, volume) NOT LIKE '%nan%'
  AND open BETWEEN 0.005 AND 1e9 AND high BETWEEN 0.005 AND 1e9
  AND low BETWEEN 0.005 AND 1e9 AND close BETWEEN 0.005 AND 1e9
  AND volume BETWEEN 0 AND 1e15
GROUP BY ticker, report_date
