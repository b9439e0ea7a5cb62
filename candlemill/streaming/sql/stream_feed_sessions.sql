WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at)
                           + INTERVAL 80 HOUR AS opens
    FROM (${valid_deliveries})
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY fetched_at) AS stretch
    FROM marked
)
SELECT ticker, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
       count(*) AS deliveries, max(date) AS newest_date
FROM numbered
GROUP BY ticker, stretch
