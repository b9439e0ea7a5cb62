WITH ends AS (SELECT ticker, max(date) AS last_date FROM (${daily_bars}) GROUP BY ticker)
SELECT ticker, CASE WHEN last_date IS NULL THEN 'never_loaded' ELSE 'behind' END AS status,
       last_date,
       CASE WHEN last_date IS NOT NULL THEN (
           SELECT count(*) FROM market_calendar
           WHERE is_open AND date > own.last_date AND date <= (SELECT max(last_date) FROM ends)
       ) END AS open_days_behind
FROM tracked_tickers LEFT JOIN ends AS own USING (ticker)
WHERE last_date IS NULL OR last_date < (SELECT max(last_date) FROM ends)
