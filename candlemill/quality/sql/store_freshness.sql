SELECT max(date) AS last_date, count(*) AS row_count FROM raw_prices
