SELECT date, ticker, open, high, low, close, adjusted_close, volume
FROM (${frame_rows})
WHERE is_bar
