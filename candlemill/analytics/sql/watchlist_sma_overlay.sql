SELECT ticker, date, close, sma_30d, window_30d_rows = 30 AS full_window,
       count(*) AS watchlist_count
FROM (${bar_averages}) JOIN (${watchlist_members}) USING (ticker)
GROUP BY ALL
