WITH history AS (${history_after_reload})
SELECT * FROM (${metrics_of_history}) WHERE report_date BETWEEN '2023-01-01' AND '2024-06-30'
