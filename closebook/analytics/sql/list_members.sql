SELECT DISTINCT list_id, upper(trim(symbol, ' ')) AS ticker FROM watchlists WHERE trim(symbol, ' ') <> ''
