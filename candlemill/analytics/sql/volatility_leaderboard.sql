WITH bars AS (${daily_bars}),
     raw_prices AS (SELECT *, NULL AS adjusted_close, NULL AS ingested_at FROM bars),
     recent AS (
         SELECT * FROM (${daily_returns})
         QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 30
     )
SELECT ticker, max(date) AS date, count(daily_return_pct) AS return_count,
       round(stddev_samp(daily_return_pct) * sqrt(252), 6) AS annualised_volatility_pct,
       rank() OVER (ORDER BY annualised_volatility_pct DESC NULLS LAST) AS volatility_rank
FROM recent
GROUP BY ticker
