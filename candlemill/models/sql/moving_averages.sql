WITH frames AS (
    SELECT date, ticker, close,
           sum(ticks) OVER w7 AS s7, count(*) OVER w7 AS n7,
           sum(ticks) OVER w30 AS s30, count(*) OVER w30 AS n30,
           sum(ticks) OVER w90 AS s90, count(*) OVER w90 AS n90
    FROM (SELECT *, (close * 10000)::HUGEINT AS ticks FROM (${staging_prices}))
    WINDOW w7 AS (PARTITION BY ticker ORDER BY date, close ROWS 6 PRECEDING),
           w30 AS (PARTITION BY ticker ORDER BY date, close ROWS 29 PRECEDING),
           w90 AS (PARTITION BY ticker ORDER BY date, close ROWS 89 PRECEDING)
)
SELECT date, ticker, close,
       ((2 * s7 + sign(s7) * n7) // (2 * n7) * 0.0001)::DECIMAL(14, 4) AS sma_7d,
       ((2 * s30 + sign(s30) * n30) // (2 * n30) * 0.0001)::DECIMAL(14, 4) AS sma_30d,
       ((2 * s90 + sign(s90) * n90) // (2 * n90) * 0.0001)::DECIMAL(14, 4) AS sma_90d,
       n30 AS window_30d_rows
FROM frames
