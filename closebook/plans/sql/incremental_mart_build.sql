WITH loads AS (FROM feed_loads),
history AS (
    SELECT ticker, report_date, close
    FROM (${raw_with_day})
    WHERE report_date NOT BETWEEN '2024-06-01' AND '2024-06-30' OR ticker NOT IN (${watched_symbols})
    UNION ALL
    SELECT ticker, report_date, close
    FROM (${history_after_loads})
    WHERE report_date BETWEEN '2024-06-01' AND '2024-06-30' AND ticker IN (${watched_symbols})
)
${metrics_of_history}
