WITH days AS (
    SELECT ticker, report_date, close_price, cents / lag(cents) OVER in_order AS ratio,
           count(*) OVER earlier + count(*) OVER onward AS days_seen,
           greatest(min(cents) OVER onward, min(cents) OVER earlier) AS upper_level,
           least(max(cents) OVER onward, max(cents) OVER earlier) AS lower_level
    FROM (${daily_closes})
    WINDOW in_order AS (PARTITION BY ticker ORDER BY report_date),
           earlier AS (in_order ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           onward AS (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
)
SELECT ticker, report_date, close_price, ratio
FROM days
QUALIFY days_seen = 10 AND 100 * upper_level >= 120 * lower_level
    AND ln(upper_level / lower_level) >= 8 * median(abs(ln(ratio))) OVER (PARTITION BY ticker)
