SELECT ticker, date, CASE WHEN sma_7d > sma_30d THEN 'bullish' ELSE 'bearish' END AS signal,
       close, sma_7d, sma_30d
FROM (${bar_averages})
WHERE window_30d_rows = 30 AND sma_7d <> sma_30d
QUALIFY signal <> lag(signal) OVER (PARTITION BY ticker ORDER BY date)
