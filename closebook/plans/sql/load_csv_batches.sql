WITH newest AS (SELECT file_name, max(file_id) AS file_id FROM (${accepted_files}) GROUP BY file_name)
SELECT regexp_replace(file_name, '\.csv$', '') AS batch_name,
       date, open, high, low, close, volume, ticker
FROM (${accepted_file_bars})
JOIN newest USING (file_id)
