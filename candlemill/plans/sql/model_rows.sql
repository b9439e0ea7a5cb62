SELECT 'staging' AS model, * FROM (${staging_prices})
UNION ALL BY NAME SELECT 'fact' AS model, * FROM (${fact_prices})
UNION ALL BY NAME SELECT 'moving_averages' AS model, * FROM (${moving_averages})
UNION ALL BY NAME SELECT 'volatility' AS model, * FROM (${rolling_volatility})
UNION ALL BY NAME SELECT 'performance' AS model, * FROM (${performance_comparison})
