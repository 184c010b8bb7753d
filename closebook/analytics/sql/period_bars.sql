SELECT ticker, period_type, date_trunc(period_type, report_date)::DATE AS period_start,
       arg_min(open, report_date) AS open_price, max(high) AS high_price, min(low) AS low_price,
       arg_max(close, report_date) AS close_price, sum(volume) AS volume, count(*) AS day_count
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS period_type FROM (${daily_bars}))
GROUP BY ALL
