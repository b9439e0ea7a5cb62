SELECT model, count(date) AS row_count, count(DISTINCT ticker) AS ticker_count,
       min(date) AS first_date, max(date) AS last_date, sum(close) AS close_sum
FROM unnest(['staging', 'fact', 'moving_averages', 'volatility', 'performance']) AS m(model)
LEFT JOIN (${model_rows}) USING (model)
GROUP BY model
