WITH paired AS (
    SELECT *, avg(log_return) OVER (PARTITION BY date) AS market FROM (${log_returns})
)
SELECT ticker, date,
       CASE WHEN stddev_samp(market) OVER w >= 1e-9 THEN regr_slope(log_return, market) OVER w END
           AS beta,
       CASE WHEN least(stddev_samp(market) OVER w, stddev_samp(log_return) OVER w) >= 1e-9
            THEN corr(log_return, market) OVER w END AS correlation
FROM paired
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 89 PRECEDING)
QUALIFY count(*) OVER w = 90
