SELECT ticker, round(indexed_performance, 2)::DECIMAL(22, 2) AS indexed_performance,
       round(cumulative_return_pct, 2)::DECIMAL(22, 2) AS total_return_pct,
       rank_on_date AS performance_rank
FROM (${performance_comparison})
QUALIFY date = max(date) OVER ()
ORDER BY 2 DESC NULLS FIRST, ticker, performance_rank
