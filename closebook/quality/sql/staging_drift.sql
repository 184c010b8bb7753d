WITH appended AS MATERIALIZED (${build_warehouse}),
once AS MATERIALIZED (
    WITH history AS (
        FROM (${raw_with_day}) SEMI JOIN (${run_intervals}) ON report_date BETWEEN first_day AND last_day
    )
    ${metrics_of_history}
)
SELECT ticker, count(DISTINCT report_date) AS distorted_days,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM ((FROM appended EXCEPT FROM once) UNION ALL (FROM once EXCEPT FROM appended))
GROUP BY ticker
