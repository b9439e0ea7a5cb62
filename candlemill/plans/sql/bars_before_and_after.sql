-- The bars without and with the deliveries, in the shape of the price table.
WITH bars AS (SELECT date, ticker, close FROM (${daily_bars})),
     winners AS (SELECT date, ticker, close FROM (${latest_bar_wins}))
SELECT 'before' AS state, * FROM bars
UNION ALL SELECT 'after', * FROM winners
UNION ALL SELECT 'after', * FROM bars ANTI JOIN winners USING (date, ticker)
UNION ALL BY NAME SELECT * FROM raw_prices WHERE false
