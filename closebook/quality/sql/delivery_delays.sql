SELECT ${as_utc_day(fetched_at)} AS fetch_date, exchange_code, count(*) AS load_count,
       count(*) FILTER (delay_seconds > 3600) AS late_loads,
       avg(delay_seconds) AS mean_delay_seconds, max(delay_seconds) AS longest_delay_seconds
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(fetched_at)) // 1000000 AS delay_seconds FROM feed_loads)
LEFT JOIN listings USING (symbol)
GROUP BY ALL
