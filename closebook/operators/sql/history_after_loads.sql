-- Raw history once the relation `loads` has been applied.
SELECT *
FROM (
    SELECT *, NULL::BIGINT AS load_id FROM (${raw_with_day})
    UNION ALL BY NAME
    SELECT bar.* EXCLUDE (fetched_at)
    FROM (${feed_as_raw}) bar
    JOIN loads ON loads.load_id = bar.load_id AND loads.symbol = bar.ticker
) bar
WHERE NOT EXISTS (
    FROM loads
    WHERE loads.symbol = bar.ticker
      AND bar.report_date BETWEEN loads.start_date AND loads.end_date
      AND (bar.load_id IS NULL OR loads.load_id > bar.load_id)
)
