SELECT *, ${as_day(date)} AS report_date FROM raw_bars
