WITH named AS (
    SELECT *, replace(symbol || '__' || start_date || '_' || end_date, '-', '') AS batch_name
    FROM feed_loads
),
logged AS (
    SELECT load_id, batch_name,
           (SELECT count(*) FILTER (bar_time::DATE < start_date OR bar_time::DATE >= end_date)
            FROM vendor_bars JOIN feed_loads USING (load_id)
            WHERE load_id = own.load_id) AS outside_rows,
           EXISTS (FROM named WHERE symbol = own.symbol AND load_id > own.load_id
                                AND landed_at < own.landed_at) AS overtaken,
           EXISTS (FROM named WHERE batch_name = own.batch_name AND symbol <> own.symbol) AS name_clash
    FROM named own
),
delivered AS (
    SELECT load_id, count(*) AS bar_rows, count(*) - count(bar_time) AS undated_rows,
           count(bar_time) - count(DISTINCT (symbol, bar_time::DATE)) FILTER (bar_time IS NOT NULL)
               AS surplus_rows
    FROM vendor_bars
    GROUP BY load_id
)
SELECT load_id,
       CASE WHEN bar_rows IS NULL THEN 'empty' WHEN batch_name IS NULL THEN 'unlogged'
            ELSE 'delivered' END AS status,
       coalesce(bar_rows, 0) AS bar_rows, coalesce(undated_rows, 0) AS undated_rows,
       coalesce(surplus_rows, 0) AS surplus_rows, outside_rows, overtaken, batch_name, name_clash
FROM logged
FULL JOIN delivered USING (load_id)
