WITH history AS (
    SELECT * FROM (${raw_with_day}) JOIN (${run_intervals}) ON report_date BETWEEN first_day AND last_day
)
${metrics_of_history}
