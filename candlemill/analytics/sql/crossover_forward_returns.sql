WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM (${daily_bars})
), outcomes AS (
    SELECT signal, (later.n - b.n)::INTEGER AS horizon, (later.ticks / b.ticks - 1) * 100 AS outcome
    FROM (${sma_crossovers}) JOIN bars AS b USING (ticker, date)
    JOIN bars AS later ON later.ticker = b.ticker AND later.n - b.n IN (7, 30, 90)
    WHERE b.close > 0 AND later.close > 0
)
SELECT signal, horizon, count(*) AS outcome_count, avg(outcome) AS mean_return_pct,
       median(outcome) AS median_return_pct,
       avg((CASE signal WHEN 'bullish' THEN outcome > 0 ELSE outcome < 0 END)::INTEGER) AS hit_rate
FROM outcomes
GROUP BY signal, horizon
