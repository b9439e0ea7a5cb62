SELECT DISTINCT * REPLACE (upper(trim(ticker, ' ')) AS ticker)
FROM bar_deliveries
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
