SELECT exchange_code, report_date, if(cents > previous_cents, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY exchange_code, report_date, side
           ORDER BY sign(previous_cents - cents) * ((cents::HUGEINT << 80) // previous_cents), ticker
       ) AS place,
       ticker, close_price, daily_return
FROM (${daily_returns})
LEFT JOIN listings ON symbol = ticker
WHERE cents <> previous_cents
QUALIFY place <= 10
