SELECT *
FROM report_sheet
WHERE report_date IS NULL OR report_date NOT BETWEEN '2024-01-01' AND '2024-06-30'
