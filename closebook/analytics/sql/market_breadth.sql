WITH counts AS (
    SELECT exchange_code, report_date,
           count(*) FILTER (cents > previous_cents) AS advancers,
           count(*) FILTER (cents < previous_cents) AS decliners,
           count(*) FILTER (cents = previous_cents) AS unchanged,
           count(*) FILTER (cents * short_rows > short_cents) AS above_short,
           count(*) FILTER (cents * long_rows > long_cents) AS above_long
    FROM (${closes_with_frames})
    LEFT JOIN listings ON symbol = ticker
    WHERE previous_cents IS NOT NULL
    GROUP BY exchange_code, report_date
)
SELECT *,
       (sum(advancers - decliners) OVER (PARTITION BY exchange_code ORDER BY report_date))::BIGINT
           AS advance_decline_line
FROM counts
