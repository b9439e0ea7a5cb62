WITH performance AS (${performance_comparison}), reports AS (
    SELECT max(date) AS date, lag(max(date)) OVER (ORDER BY max(date)) AS previous
    FROM performance
    WHERE date NOT IN (SELECT date FROM market_calendar WHERE NOT is_open)
    GROUP BY date_trunc('month', date)
), highest AS (
    SELECT * FROM (${model_rows}) JOIN reports USING (date)
    QUALIFY close = max(close) OVER (PARTITION BY model, ticker, date)
), standings AS (
    SELECT date, previous, ticker,
           max(COLUMNS('^(close|indexed_.*|rank_on_date|sma_.*|annualised_.*)$'))
    FROM highest
    GROUP BY date, previous, ticker
)
SELECT s.date, s.ticker, s.close, s.indexed_performance, s.rank_on_date,
       p.rank_on_date - s.rank_on_date AS places_gained,
       s.sma_7d, s.sma_30d, s.annualised_volatility_pct
FROM standings AS s LEFT JOIN standings AS p ON p.ticker = s.ticker AND p.date = s.previous
