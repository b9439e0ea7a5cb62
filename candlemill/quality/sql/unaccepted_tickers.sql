SELECT model, ticker, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       upper(trim(ticker, ' ')) IN (SELECT ticker FROM tracked_tickers) AS spelling_only
FROM (
    SELECT 'raw' AS model, ticker, date FROM raw_prices
    UNION ALL
    SELECT 'staging', ticker, date FROM (${staging_prices})
)
WHERE ticker NOT IN (SELECT ticker FROM tracked_tickers)
GROUP BY model, ticker
