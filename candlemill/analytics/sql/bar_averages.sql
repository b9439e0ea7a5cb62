-- The moving-average mart over one bar per ticker and date.
WITH bars AS (${daily_bars}),
     raw_prices AS (SELECT *, NULL AS adjusted_close, NULL AS ingested_at FROM bars)
SELECT * FROM (${moving_averages})
