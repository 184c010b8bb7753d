WITH covered AS (
    SELECT load_id, day, load_id = max(load_id) OVER (PARTITION BY symbol, day) AS is_live
    FROM (
        SELECT load_id, symbol, start_date + unnest(range(end_date - start_date + 1))::INT AS day
        FROM feed_loads
    )
)
SELECT load_id, symbol, count(day) AS covered_days, count(*) FILTER (is_live) AS live_days,
       min(day) FILTER (is_live) AS first_live, max(day) FILTER (is_live) AS last_live,
       live_days = 0 AS superseded
FROM feed_loads
LEFT JOIN covered USING (load_id)
GROUP BY load_id, symbol
