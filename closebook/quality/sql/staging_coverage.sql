WITH runs AS (${run_intervals}),
days AS (
    SELECT report_date, count(*) AS raw_rows, count(DISTINCT ticker) AS tickers,
           (SELECT count(*) FROM runs WHERE report_date BETWEEN first_day AND last_day) AS run_count
    FROM (${raw_with_day})
    WHERE report_date IS NOT NULL
    GROUP BY report_date
)
SELECT *, raw_rows * run_count AS appended_rows,
       CASE run_count WHEN 0 THEN 'never' WHEN 1 THEN 'once' ELSE 'repeated' END AS status
FROM days
