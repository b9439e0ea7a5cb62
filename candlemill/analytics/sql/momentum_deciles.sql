WITH closes AS (${month_closes}), participants AS (
    SELECT m.month_start, m.ticker, m1.ticks / m7.ticks AS momentum,
           (m.ticks / m1.ticks - 1) * 100 AS outcome
    FROM closes AS m
    JOIN closes AS m1 ON m1.ticker = m.ticker AND m1.month_start + INTERVAL 1 MONTH = m.month_start
    JOIN closes AS m7 ON m7.ticker = m.ticker AND m7.month_start + INTERVAL 7 MONTH = m.month_start
), placed AS (
    SELECT *, ceil(10 * row_number() OVER (PARTITION BY month_start ORDER BY momentum, ticker)
                   / count(*) OVER (PARTITION BY month_start))::INTEGER AS decile
    FROM participants
)
SELECT month_start, decile, count(*) AS ticker_count, avg(momentum) AS mean_momentum,
       avg(outcome) AS mean_return_pct
FROM placed
GROUP BY month_start, decile
