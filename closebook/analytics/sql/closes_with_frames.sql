SELECT *,
       lag(cents) OVER in_order AS previous_cents,
       sum(cents) OVER short AS short_cents, count(*) OVER short AS short_rows,
       sum(cents) OVER long AS long_cents, count(*) OVER long AS long_rows
FROM (${daily_closes})
WINDOW in_order AS (PARTITION BY ticker ORDER BY report_date),
       short AS (in_order ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING),
       long AS (in_order ROWS BETWEEN 51 PRECEDING AND 1 PRECEDING)
