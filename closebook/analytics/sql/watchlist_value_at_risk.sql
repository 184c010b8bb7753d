WITH losses AS (
    SELECT list_id, report_date, -avg(daily_return) AS loss
    FROM (${list_members})
    JOIN (${daily_returns}) USING (ticker)
    GROUP BY list_id, report_date
),
tails AS (
    SELECT *, list_reverse_sort(list(loss) OVER earlier)[:13] AS worst
    FROM losses
    WINDOW earlier AS (
        PARTITION BY list_id ORDER BY report_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 250
)
SELECT list_id, report_date, worst[13] AS value_at_risk, list_avg(worst) AS expected_shortfall,
       loss - worst[13] > 1e-9 AS breach
FROM tails
