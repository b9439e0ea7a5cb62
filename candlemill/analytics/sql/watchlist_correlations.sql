WITH members AS (${watchlist_members}), daily AS (${log_returns}), pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS watchlist_count
    FROM members AS a JOIN members AS b USING (watchlist_id)
    WHERE a.ticker < b.ticker
    GROUP BY 1, 2
)
SELECT ticker_a, ticker_b, watchlist_count, count(*) AS common_days,
       CASE WHEN least(stddev_samp(a.log_return), stddev_samp(b.log_return)) >= 1e-9
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM pairs
JOIN daily AS a ON a.ticker = ticker_a
JOIN daily AS b ON b.ticker = ticker_b AND b.date = a.date
GROUP BY 1, 2, 3
HAVING count(*) >= 60
