report_date,
${as_price(open)} AS open_price,
${as_price(close)} AS close_price,
${as_price(high)} AS high_price,
${as_price(low)} AS low_price,
volume,
ticker
