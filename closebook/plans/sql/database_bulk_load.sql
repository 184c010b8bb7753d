SELECT date,
       if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
       if(isfinite(volume), volume, NULL) AS volume,
       ticker
FROM raw_bars
WHERE coalesce(length(date), 0) <= 12 AND length(ticker) <= 20
