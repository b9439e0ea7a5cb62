WITH histories AS (
    SELECT ticker, date, close, list(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY date) AS past
    FROM (${daily_bars})
)
SELECT ticker, date, close,
       list_reduce(past, lambda mean, price: mean + 2 / 8 * (price - mean)) AS ema_7d,
       list_reduce(past, lambda mean, price: mean + 2 / 31 * (price - mean)) AS ema_30d,
       list_reduce(past, lambda mean, price: mean + 2 / 91 * (price - mean)) AS ema_90d
FROM histories
