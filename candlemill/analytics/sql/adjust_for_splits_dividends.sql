WITH bars AS (${daily_bars}), actions AS (
    SELECT DISTINCT * REPLACE (upper(trim(ticker, ' ')) AS ticker)
    FROM corporate_actions
    WHERE kind IN ('split', 'dividend') AND amount > 0
), factors AS (
    SELECT a.ticker, ex_date,
           CASE WHEN kind = 'split' THEN 1 / amount WHEN close > amount THEN 1 - amount / close END
               AS factor
    FROM actions AS a ASOF JOIN bars AS b ON a.ticker = b.ticker AND ex_date > date
    WHERE ex_date <= (SELECT max(date) FROM bars WHERE ticker = a.ticker)
)
SELECT b.ticker, date, close, coalesce(product(factor), 1) AS price_factor,
       close * price_factor AS adjusted_close
FROM bars AS b LEFT JOIN factors AS f ON f.ticker = b.ticker AND ex_date > date
GROUP BY b.ticker, date, close
