WITH winners AS (${winning_lines})
SELECT date, ticker, open, high, low, close, adjusted_close, volume, batch_ts AS ingested_at
FROM winners
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM (${keyed_prices}) ANTI JOIN winners USING (date, ticker)
