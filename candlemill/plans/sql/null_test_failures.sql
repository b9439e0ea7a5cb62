WITH failures AS (
    SELECT 'raw' AS model, 'close' AS column_name, ticker, date FROM raw_prices WHERE close IS NULL
    UNION ALL
    SELECT 'raw', 'volume', ticker, date FROM raw_prices WHERE volume IS NULL
    UNION ALL
    SELECT unnest(['staging', 'fact']), 'volume', ticker, date
    FROM (${staging_prices}) WHERE volume IS NULL
    UNION ALL
    SELECT 'performance', 'indexed_performance', ticker, date
    FROM (${performance_comparison}) WHERE indexed_performance IS NULL
)
SELECT model, column_name, ticker,
       count(*) AS null_rows, min(date) AS first_date, max(date) AS last_date
FROM failures
GROUP BY ALL
