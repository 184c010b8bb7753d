WITH closes AS (${daily_closes}),
pairs AS (
    SELECT closes.ticker,
           closes.cents / lag(closes.cents) OVER in_order - 1 AS own,
           fund.cents / lag(fund.cents) OVER in_order - 1 AS market
    FROM closes
    JOIN (FROM closes WHERE ticker = 'ALLMKT') fund USING (report_date)
    WINDOW in_order AS (PARTITION BY closes.ticker ORDER BY report_date)
)
SELECT ticker, count(own) AS pair_count,
       if(min(market) < max(market), round(regr_slope(own, market), 8), NULL) AS beta,
       if(min(market) < max(market), round(regr_intercept(own, market), 8), NULL) AS alpha,
       if(min(market) < max(market) AND min(own) < max(own), round(corr(own, market), 8), NULL)
           AS correlation
FROM pairs
GROUP BY ticker
HAVING pair_count >= 30
