SELECT *, cents / previous_cents - 1 AS daily_return
FROM (
    SELECT *, lag(cents) OVER (PARTITION BY ticker ORDER BY report_date) AS previous_cents
    FROM (${daily_closes})
)
WHERE previous_cents IS NOT NULL
