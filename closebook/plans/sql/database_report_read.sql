SELECT * FROM (${closing_metrics}) WHERE report_date BETWEEN '2024-06-01' AND '2024-06-30'
