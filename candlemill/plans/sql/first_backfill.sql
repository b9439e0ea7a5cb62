WITH stored AS (SELECT * FROM (${downloaded_closes}) WHERE length(ticker) BETWEEN 1 AND 10)
SELECT ticker, count(date) AS stored_rows, min(date) AS first_date, max(date) AS last_date,
       arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
       count(date) - count(volume) AS null_volumes
FROM tracked_tickers LEFT JOIN stored USING (ticker)
GROUP BY ticker
