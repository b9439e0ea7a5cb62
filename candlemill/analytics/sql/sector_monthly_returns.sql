WITH closes AS (${month_closes}), monthly AS (
    SELECT m.ticker, m.month_start, coalesce(t.sector, 'unknown') AS branch,
           (m.ticks / m1.ticks - 1) * 100 AS outcome
    FROM closes AS m
    JOIN closes AS m1 ON m1.ticker = m.ticker AND m1.month_start + INTERVAL 1 MONTH = m.month_start
    LEFT JOIN tracked_tickers AS t ON t.ticker = m.ticker
)
SELECT CASE WHEN branch IS NULL THEN 'market' ELSE 'sector' END AS grain,
       coalesce(branch, 'all') AS sector, month_start, count(*) AS ticker_count,
       avg(outcome) AS mean_return_pct, median(outcome) AS median_return_pct,
       first(ticker ORDER BY outcome DESC, ticker) AS best_ticker
FROM monthly
GROUP BY month_start, ROLLUP (branch)
