WITH old_prices AS (${keyed_prices}), new_prices AS (${load_landing_files}), totals AS (
    SELECT false AS is_current, * FROM (WITH raw_prices AS (FROM old_prices) FROM (${build_models}))
    UNION ALL
    SELECT true, * FROM (WITH raw_prices AS (FROM new_prices) FROM (${build_models}))
)
SELECT run_no, model,
       CASE WHEN (run_no, model) IN ((2, 'fact'), (3, 'volatility')) THEN 'failed'
            WHEN run_no = 2 AND model <> 'staging' THEN 'skipped'
            ELSE 'built' END AS status,
       row_count, ticker_count, first_date, last_date, close_sum
FROM unnest([1, 2, 3, 4]) AS runs(run_no) JOIN totals
ON is_current = (run_no >= CASE model WHEN 'staging' THEN 2 WHEN 'volatility' THEN 4 ELSE 3 END)
