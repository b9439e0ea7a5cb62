SELECT id, date, upper(trim(ticker, ' ')) AS ticker, open, high, low, close, adjusted_close, volume
FROM raw_prices
WHERE (SELECT max(date) FROM raw_prices) - date BETWEEN 1 AND 1825
  AND upper(trim(ticker, ' ')) IN (SELECT ticker FROM tracked_tickers)
