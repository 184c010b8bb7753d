SELECT DISTINCT upper(trim(symbol, ' ')) AS symbol FROM watchlists WHERE trim(symbol, ' ') <> ''
