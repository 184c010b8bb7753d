WITH bars AS (FROM (${raw_with_day}) UNION ALL BY NAME FROM (${feed_as_raw}))
SELECT ticker, report_date, open, high, low, close, volume, load_id,
       CASE count(load_id) OVER same_day
           WHEN 0 THEN 'kept' WHEN count(*) OVER same_day THEN 'inserted' ELSE 'updated'
       END AS action
FROM bars
WHERE report_date IS NOT NULL
WINDOW same_day AS (PARTITION BY ticker, report_date)
QUALIFY 1 = row_number() OVER (
    same_day ORDER BY load_id DESC, volume DESC, close DESC, open DESC, high DESC, low DESC
)
