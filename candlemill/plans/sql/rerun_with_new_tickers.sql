WITH first_frames AS (
    SELECT * FROM vendor_frames
    WHERE upper(ticker) IN (SELECT ticker FROM tracked_tickers)
    QUALIFY row_number() OVER (PARTITION BY upper(ticker) ORDER BY fetched_at, frame_id) = 1
), downloads AS (
    SELECT 1 AS run, * FROM (WITH vendor_frames AS (FROM first_frames) FROM (${downloaded_closes}))
    UNION ALL
    SELECT 2, * FROM (${downloaded_closes})
), raw_prices AS (
    SELECT *, NULL AS ingested_at, {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume} AS new,
           any_value(new) FILTER (run = 1) OVER bar AS old
    FROM downloads
    WHERE length(ticker) BETWEEN 1 AND 10
    WINDOW bar AS (PARTITION BY date, ticker)
    QUALIFY run = max(run) OVER bar
)
SELECT DISTINCT p.date, p.ticker,
       CASE WHEN old IS NULL THEN 'insert'
            WHEN old IS NOT DISTINCT FROM new THEN 'unchanged'
            ELSE 'update' END AS change_type,
       old.c AS old_close, p.close, volume, indexed_performance
FROM raw_prices AS p JOIN (${performance_comparison}) AS m
ON (m.date, m.ticker, m.close) = (p.date, trim(p.ticker, ' '), p.close)
