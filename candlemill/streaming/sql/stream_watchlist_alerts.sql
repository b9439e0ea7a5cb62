WITH scaled AS (
    SELECT *, ((close - open)::DECIMAL(30, 4) * 10000)::HUGEINT * 1000000 AS gain,
           (open * 10000)::HUGEINT AS base
    FROM (${valid_deliveries})
    WHERE open > 0
)
SELECT watchlist_id, ticker, date, delivery_id, fetched_at,
       ((2 * gain + sign(gain) * base) // (2 * base) * 0.0001)::DECIMAL(24, 4)
           AS intraday_return_pct
FROM scaled JOIN (${watchlist_members}) USING (ticker)
WHERE abs(intraday_return_pct) >= 5
QUALIFY row_number() OVER (
    PARTITION BY watchlist_id, ticker, date ORDER BY fetched_at, delivery_id
) = 1
