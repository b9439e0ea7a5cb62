WITH marked AS (
    SELECT *, year(date)::INTEGER AS calendar_year,
           row_number() OVER (PARTITION BY ticker, year(date) ORDER BY log_return)
               <= ceil(count(*) OVER (PARTITION BY ticker, year(date)) / 20) AS is_worst
    FROM (${log_returns})
)
SELECT ticker, calendar_year, count(*) AS return_count, avg(log_return) * 252 AS annual_return,
       stddev_samp(log_return) * sqrt(252) AS annual_volatility,
       CASE WHEN annual_volatility >= 1e-9 THEN annual_return / annual_volatility END
           AS reward_to_risk,
       max(log_return) FILTER (is_worst) AS value_at_risk,
       avg(log_return) FILTER (is_worst) AS expected_shortfall
FROM marked
GROUP BY ticker, calendar_year
HAVING count(*) >= 20
