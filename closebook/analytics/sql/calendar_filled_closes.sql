WITH closes AS (${daily_closes}),
calendar AS (
    SELECT ticker,
           min(report_date) + unnest(range(max(report_date) - min(report_date) + 1))::INT AS calendar_date
    FROM closes
    GROUP BY ticker
)
SELECT calendar.ticker, calendar_date, close_price, report_date AS source_date,
       calendar_date - report_date AS age_days
FROM calendar
ASOF JOIN closes ON calendar.ticker = closes.ticker AND calendar_date >= report_date
