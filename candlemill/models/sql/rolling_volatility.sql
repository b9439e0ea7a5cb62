-- Of several equal rows, those that follow their own copy come last.
WITH frames AS (
    SELECT *, stddev_samp(daily_return_pct) OVER w AS deviation,
           sum((daily_return_pct * 1000000)::HUGEINT) OVER w AS total,
           nullif(count(daily_return_pct) OVER w, 0) AS n
    FROM (${daily_returns})
    WINDOW w AS (PARTITION BY ticker ORDER BY date, close, close = previous_close ROWS 29 PRECEDING)
)
SELECT date, ticker, close, daily_return_pct,
       round(deviation, 6) AS volatility_30d_pct,
       round(deviation * sqrt(252), 6) AS annualised_volatility_pct,
       ((2 * total + sign(total) * n) // (2 * n) * 0.000001)::DECIMAL(26, 6) AS avg_return_30d_pct
FROM frames
