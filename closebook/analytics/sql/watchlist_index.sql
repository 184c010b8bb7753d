SELECT list_id, report_date, count(*) AS member_count,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY list_id ORDER BY report_date) AS index_level
FROM (${list_members})
JOIN (${daily_returns}) USING (ticker)
GROUP BY list_id, report_date
