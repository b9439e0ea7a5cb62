WITH marked AS (
    SELECT *, (open, high, low, close, adjusted_close, volume) AS bar,
           bar IS DISTINCT FROM lag(bar) OVER w AS differs
    FROM (${valid_deliveries})
    WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, delivery_id)
), numbered AS (
    SELECT *, count(*) FILTER (differs) OVER w AS version_no
    FROM marked
    WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, delivery_id)
)
SELECT ticker, date, version_no, open, high, low, close, adjusted_close, volume,
       count(*) AS deliveries, min(fetched_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY ticker, date ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY ticker, date, version_no, open, high, low, close, adjusted_close, volume
