WITH facts AS (
    SELECT upper(ticker) AS symbol, NULL::DATE AS date,
           CASE WHEN frame_id IN (SELECT frame_id FROM (${usable_frames}))
                THEN 'usable' ELSE 'unusable' END AS fact
    FROM vendor_frames
    UNION ALL
    SELECT ticker, date, CASE WHEN is_bar THEN 'kept' ELSE 'dropped' END FROM (${frame_rows})
)
SELECT symbol IS NULL AS is_total, coalesce(symbol, 'ALL') AS ticker,
       count(*) FILTER (fact IN ('usable', 'unusable')) AS frames,
       count(*) FILTER (fact = 'unusable') AS unusable_frames,
       count(*) FILTER (fact = 'kept') AS kept_rows,
       count(*) FILTER (fact = 'dropped') AS dropped_rows,
       min(date) FILTER (fact = 'kept') AS first_date,
       max(date) FILTER (fact = 'kept') AS last_date
FROM facts
GROUP BY ROLLUP (symbol)
