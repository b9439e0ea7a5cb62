WITH fresh AS (
    SELECT * FROM (${downloaded_closes}) WHERE age <= 365 AND length(ticker) BETWEEN 1 AND 10
), upserted AS (
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * FROM raw_prices ANTI JOIN fresh USING (date, ticker)
), raw_prices AS (
    SELECT * FROM upserted
), closes AS (
    SELECT ticker, count(*) AS bar_count, max(date) AS date,
           list(close ORDER BY date DESC, close DESC)[1:30] AS newest
    FROM (${staging_prices})
    GROUP BY ticker
), means AS (
    SELECT *, newest[1] AS close, (list_sum(newest) * 10000)::HUGEINT AS total, len(newest) AS n
    FROM closes
), deviations AS (
    SELECT ticker, list_stddev_samp(
               list(daily_return_pct ORDER BY date DESC, close DESC, close <> previous_close)[1:30]
           ) AS deviation
    FROM (${daily_returns})
    GROUP BY ticker
)
SELECT DISTINCT ticker, bar_count, date, close,
       ((2 * total + sign(total) * n) // (2 * n) * 0.0001)::DECIMAL(14, 4) AS sma_30d,
       round(deviation * sqrt(252), 6) AS annualised_volatility_pct,
       indexed_performance, rank_on_date
FROM means JOIN (${performance_comparison}) USING (ticker, date, close)
LEFT JOIN deviations USING (ticker)
