SELECT * EXCLUDE (report_date)
FROM (${raw_with_day})
WHERE report_date IS NULL
   OR report_date NOT BETWEEN '2024-01-31' AND '2024-03-01'
   OR ticker NOT IN (${watched_symbols})
