WITH pairs AS (
    SELECT date, ticker, close,
           lag(close) OVER (PARTITION BY ticker ORDER BY date, close) AS previous_close
    FROM (${staging_prices})
), scaled AS (
    SELECT *, ((close - previous_close)::DECIMAL(30, 4) * 10000)::HUGEINT * 100000000 AS gain,
           CASE WHEN previous_close > 0 THEN (previous_close * 10000)::HUGEINT END AS base
    FROM pairs
    WHERE previous_close IS NOT NULL
)
SELECT date, ticker, close, previous_close,
       ((2 * gain + sign(gain) * base) // (2 * base) * 0.000001)::DECIMAL(26, 6) AS daily_return_pct
FROM scaled
