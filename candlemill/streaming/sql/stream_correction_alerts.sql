SELECT ticker, date, min(close) AS min_close, max(close) AS max_close,
       first(close ORDER BY fetched_at, delivery_id) AS first_close,
       last(close ORDER BY fetched_at, delivery_id) AS latest_close
FROM (${valid_deliveries})
GROUP BY ticker, date
HAVING 100 * (max(close) - min(close)) > abs(min(close))
