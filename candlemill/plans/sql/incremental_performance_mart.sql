WITH states AS (${bars_before_and_after}), old_mart AS (
    WITH raw_prices AS (SELECT * FROM states WHERE state = 'before')
    SELECT * FROM (${performance_comparison})
), new_mart AS (
    WITH raw_prices AS (SELECT * FROM states WHERE state = 'after')
    SELECT * FROM (${performance_comparison})
)
SELECT date, ticker, CASE WHEN o.close IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       n.* EXCLUDE (date, ticker, cumulative_return_pct)
FROM (SELECT * FROM new_mart EXCEPT SELECT * FROM old_mart) AS n
LEFT JOIN old_mart AS o USING (date, ticker)
