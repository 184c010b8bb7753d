WITH accepted AS (${accepted_files})
SELECT file_id, date, open, high, low, close, volume, ticker
FROM (${accepted_file_bars}) bar
WHERE NOT EXISTS (
    FROM accepted later
    WHERE later.symbol = bar.symbol
      AND later.file_id > bar.file_id
      AND bar.report_date BETWEEN later.start_date AND later.end_date
)
