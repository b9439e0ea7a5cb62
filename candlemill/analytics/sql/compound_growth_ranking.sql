WITH bars AS (${daily_bars}), spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
           arg_max(ticks, date) / arg_min(ticks, date) AS growth_factor
    FROM bars
    WHERE close > 0 AND (SELECT max(date) FROM bars) - date <= 1825
    GROUP BY ticker
    HAVING last_date - first_date >= 365
)
SELECT *, (pow(growth_factor, 365 / (last_date - first_date)) - 1) * 100 AS annual_growth_pct,
       rank() OVER (ORDER BY round(annual_growth_pct, 6) DESC) AS growth_rank
FROM spans
