SELECT * EXCLUDE (report_date) FROM (${history_after_reload})
