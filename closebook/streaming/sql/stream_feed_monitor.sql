SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, exchange_code,
       count(DISTINCT load_id) AS load_count, count(*) AS bar_rows,
       count(*) FILTER (bar_time IS NULL OR close IS NULL OR NOT isfinite(close) OR close <= 0)
           AS unusable_rows,
       max(bar_time::DATE) AS newest_date
FROM vendor_bars
LEFT JOIN listings USING (symbol)
GROUP BY ALL
