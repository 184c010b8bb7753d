-- What the behaviour clusters are formed from.
SELECT ticker, avg(change) AS mean_return, stddev_samp(change) AS return_sd,
       ln(arg_max(close_price, report_date)) AS log_close
FROM (SELECT *, greatest(-0.2, least(0.2, daily_return)) AS change FROM (${daily_returns}))
GROUP BY ticker
HAVING count(*) >= 100
