SELECT date, upper(trim(r.ticker, ' ')) AS ticker, count(*) AS row_count,
       list(r.ticker ORDER BY r.ticker) AS spellings,
       min(close) AS min_close, max(close) AS max_close
FROM raw_prices AS r
WHERE close IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
