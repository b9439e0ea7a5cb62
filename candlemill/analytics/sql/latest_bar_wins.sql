SELECT date, ticker, open, high, low, close, coalesce(adjusted_close, close) AS adjusted_close,
       volume, fetched_at, count(*) OVER (PARTITION BY ticker, date) AS deliveries
FROM (${valid_deliveries})
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, delivery_id DESC) = 1
