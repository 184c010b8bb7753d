SELECT *
FROM (${raw_with_day})
WHERE report_date IS NULL
   OR report_date NOT BETWEEN '2023-02-16' AND '2024-06-30'
   OR ticker NOT IN (${watched_symbols})
UNION ALL BY NAME
SELECT * EXCLUDE (load_id, fetched_at)
FROM (${feed_as_raw})
WHERE report_date BETWEEN '2023-02-16' AND '2024-06-29' AND ticker IN (${watched_symbols})
QUALIFY load_id = max(load_id) OVER (PARTITION BY ticker, report_date)
