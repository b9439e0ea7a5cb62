WITH candidates AS (
    SELECT *, false AS is_delivery FROM raw_prices
    UNION ALL BY NAME
    SELECT *, delivery_id AS id, fetched_at AS ingested_at, true AS is_delivery FROM bar_deliveries
)
SELECT date, ticker, open, high, low, close, adjusted_close, volume, ingested_at,
       CASE WHEN date IS NULL THEN 'missing_date'
            WHEN ticker IS NULL THEN 'missing_ticker'
            WHEN length(ticker) > 10 THEN 'long_ticker'
            WHEN row_number() OVER preference = 1 THEN 'stored'
            ELSE 'repeated_key' END AS outcome
FROM candidates
WINDOW preference AS (
    PARTITION BY date, ticker ORDER BY close IS NULL, ingested_at DESC, is_delivery DESC, id DESC
)
