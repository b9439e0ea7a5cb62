SELECT DISTINCT ticker, date, close,
       first_value(date) OVER w AS first_date, first_value(close) OVER w AS first_close
FROM (${staging_prices})
WINDOW w AS (PARTITION BY ticker ORDER BY date, close)
