-- Prices also come as whole ticks of 0.0001, since DuckDB divides decimals as doubles.
SELECT date, upper(trim(ticker, ' ')) AS ticker, open, high, low, close, volume,
       (close * 10000)::HUGEINT AS ticks
FROM raw_prices
WHERE id IN (
    SELECT max(id) FROM raw_prices WHERE close IS NOT NULL GROUP BY upper(trim(ticker, ' ')), date
)
