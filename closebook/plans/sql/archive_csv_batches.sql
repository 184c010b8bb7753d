WITH batches AS (
    SELECT replace(symbol || '__' || start_date || '_' || end_date, '-', '') AS batch_name,
           load_id, symbol AS ticker
    FROM feed_loads
    QUALIFY load_id = max(load_id) OVER (PARTITION BY batch_name)
)
SELECT batch_name, date, open, high, low, close, volume, ticker
FROM (${feed_as_raw})
JOIN batches USING (load_id, ticker)
