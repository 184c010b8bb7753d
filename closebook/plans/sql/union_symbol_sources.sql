SELECT 'raw_' || lower(ticker) AS source_name, *
FROM raw_bars
WHERE lower(ticker) IN (SELECT lower(trim(symbol, ' ')) FROM watchlists)
