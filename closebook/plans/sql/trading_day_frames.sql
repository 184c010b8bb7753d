WITH numbered AS (
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY report_date) AS date_index, report_date
    FROM (${raw_with_day})
    WHERE report_date IS NOT NULL
)
SELECT *,
       lag(report_date) OVER in_order AS previous_date,
       count(*) OVER short AS short_rows, min(report_date) OVER short AS short_start,
       count(*) OVER long AS long_rows, min(report_date) OVER long AS long_start
FROM numbered
WINDOW in_order AS (PARTITION BY ticker ORDER BY date_index),
       short AS (in_order ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING),
       long AS (in_order ROWS BETWEEN 51 PRECEDING AND 1 PRECEDING)
