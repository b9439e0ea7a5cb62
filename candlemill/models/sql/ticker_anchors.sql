SELECT ticker, date AS anchor_date, close AS anchor_close
FROM (${staging_prices})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date, close) = 1
