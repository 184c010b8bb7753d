WITH loads AS (FROM feed_loads)
SELECT * EXCLUDE (report_date) FROM (${history_after_loads})
