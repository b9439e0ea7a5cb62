SELECT date, upper(trim(ticker, ' ')) AS ticker, open, high, low, close,
       coalesce(adjusted_close, close) AS adjusted_close, volume, ingested_at
FROM raw_prices
WHERE close IS NOT NULL
