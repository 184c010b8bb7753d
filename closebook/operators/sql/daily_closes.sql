SELECT *, (close_price * 100)::BIGINT AS cents
FROM (
    SELECT ticker, report_date, max(${as_price(close)}) AS close_price
    FROM (${raw_with_day})
    WHERE report_date IS NOT NULL AND close BETWEEN 0.005 AND 1e9 AND ${as_price(close)} IS NOT NULL
    GROUP BY ticker, report_date
)
