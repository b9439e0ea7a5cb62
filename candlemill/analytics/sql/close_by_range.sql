WITH bars AS (${daily_bars})
SELECT range_name, ticker, count(*) AS bar_count,
       list(date ORDER BY date) AS dates, list(close ORDER BY date) AS closes
FROM bars, (VALUES ('1M', 1), ('3M', 3), ('6M', 6), ('1Y', 12), ('ALL', NULL)) AS r(range_name, n)
WHERE n IS NULL OR date > (SELECT max(date) FROM bars) - to_months(n)
GROUP BY range_name, ticker
