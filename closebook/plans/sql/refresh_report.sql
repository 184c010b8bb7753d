SELECT *
FROM report_sheet
WHERE report_date IS NULL OR report_date NOT BETWEEN '2023-01-01' AND '2024-06-30'
UNION ALL
SELECT NULL, COLUMNS(*)::VARCHAR
FROM (${closing_metrics})
WHERE report_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
