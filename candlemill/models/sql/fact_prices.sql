-- (2a + sign(a) b) // 2b is a / b rounded half away from zero.
WITH scaled AS (
    SELECT *, ((high + low)::DECIMAL(30, 4) * 10000)::HUGEINT AS doubled,
           ((close - open)::DECIMAL(30, 4) * 10000)::HUGEINT * 1000000 AS gain,
           CASE WHEN open > 0 THEN (open * 10000)::HUGEINT END AS base
    FROM (${staging_prices})
)
SELECT date, ticker, open, high, low, close, adjusted_close, volume,
       (high - low)::DECIMAL(15, 4) AS intraday_range,
       ((doubled + sign(doubled)) // 2 * 0.0001)::DECIMAL(14, 4) AS mid_price,
       ((2 * gain + sign(gain) * base) // (2 * base) * 0.0001)::DECIMAL(24, 4)
           AS intraday_return_pct
FROM scaled
