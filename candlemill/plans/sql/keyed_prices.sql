SELECT * FROM raw_prices
QUALIFY id = max(id) OVER (PARTITION BY date, ticker)
