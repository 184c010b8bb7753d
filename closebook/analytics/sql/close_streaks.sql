WITH moves AS (
    SELECT *, CASE sign(cents - previous_cents) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS direction
    FROM (${daily_returns})
),
streaks AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker ORDER BY report_date)
           - row_number() OVER (PARTITION BY ticker, direction ORDER BY report_date) AS streak
    FROM moves
)
SELECT ticker, min(report_date) AS start_date, max(report_date) AS end_date, direction,
       count(*) AS day_count,
       (sum(cents - previous_cents)::BIGINT * 0.01)::DECIMAL(19, 2) AS total_change
FROM streaks
GROUP BY ticker, direction, streak
