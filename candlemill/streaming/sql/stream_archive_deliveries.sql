SELECT DISTINCT delivery_id,
       CASE WHEN date IS NULL THEN 'missing_date' WHEN ticker IS NULL THEN 'missing_ticker'
            WHEN close IS NULL THEN 'missing_close' ELSE 'accepted' END AS status,
       date, upper(trim(ticker, ' ')) AS ticker, close, fetched_at
FROM bar_deliveries
