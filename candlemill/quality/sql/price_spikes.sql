WITH near AS (
    SELECT ticker, date, close, median(close::DECIMAL(15, 5)) OVER w AS local_median,
           count(*) OVER w AS n
    FROM (${daily_bars})
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT * EXCLUDE (n), CASE WHEN close > local_median THEN 'high' ELSE 'low' END AS direction
FROM near
WHERE n >= 5 AND local_median > 0 AND (close > 2 * local_median OR 2 * close < local_median)
