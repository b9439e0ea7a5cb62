WITH tested AS MATERIALIZED (
    SELECT 'raw' AS model, * FROM raw_prices UNION ALL BY NAME (${model_rows})
), required(model, column_names) AS (
    VALUES ('raw', ['date', 'ticker', 'close', 'volume']),
           ('staging', ['date', 'ticker', 'close', 'volume']),
           ('fact', ['date', 'ticker', 'close', 'volume']),
           ('moving_averages', ['date', 'ticker', 'close']),
           ('volatility', ['date', 'ticker']),
           ('performance', ['date', 'ticker', 'indexed_performance'])
), results AS (
    SELECT model, 'not_null' AS test_name, column_name, (
               SELECT count(*) FROM tested WHERE model = r.model AND CASE column_name
                   WHEN 'date' THEN date IS NULL WHEN 'ticker' THEN ticker IS NULL
                   WHEN 'close' THEN close IS NULL WHEN 'volume' THEN volume IS NULL
                   ELSE indexed_performance IS NULL END
           ) AS failures
    FROM (SELECT model, unnest(column_names) AS column_name FROM required) AS r
    UNION ALL
    SELECT model, 'accepted_values', 'ticker', (
               SELECT count(DISTINCT ticker) FROM tested
               WHERE model = r.model AND ticker NOT IN (SELECT ticker FROM tracked_tickers))
    FROM unnest(['raw', 'staging', 'fact']) AS r(model)
)
SELECT *, failures = 0 AS passed FROM results
