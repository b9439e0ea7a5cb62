WITH raw_prices AS (SELECT *, fetched_at AS ingested_at FROM (${latest_bar_wins}))
SELECT * FROM (${moving_averages})
