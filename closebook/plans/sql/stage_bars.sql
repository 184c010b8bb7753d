SELECT ${staged_columns}
FROM (${raw_with_day})
WHERE report_date BETWEEN '2023-01-01' AND '2024-06-30'
