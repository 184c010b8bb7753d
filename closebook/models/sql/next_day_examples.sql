-- The days that the next-day models learn from and are tested on.
WITH days AS (
    SELECT *, lead(cents) OVER in_order AS next_cents, lead(report_date) OVER in_order AS next_date
    FROM (${closes_with_frames})
    WINDOW in_order AS (PARTITION BY ticker ORDER BY report_date)
)
SELECT ticker, report_date,
       greatest(-0.2, least(0.2, cents / previous_cents - 1)) AS over_previous,
       greatest(-0.2, least(0.2, 21 * cents / short_cents - 1)) AS over_short_mean,
       greatest(-0.2, least(0.2, 51 * cents / long_cents - 1)) AS over_long_mean,
       greatest(-0.2, least(0.2, next_cents / cents - 1)) AS target,
       next_date < '2024-01-01' AS is_training
FROM days
WHERE long_rows = 51 AND next_date IS NOT NULL
