WITH history AS (
    SELECT *
    FROM (${raw_with_day})
    WHERE report_date <= if(ticker IN (${watched_symbols}), DATE '2024-06-30', DATE '2024-03-31')
)
${metrics_of_history}
