WITH latest AS (
    SELECT * FROM (${usable_frames})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, frame_id DESC) = 1
), named AS (
    SELECT *, [translate(lower(trim(s.metric)), ' -', '__') FOR s IN series] AS metrics FROM latest
), cells AS (
    SELECT ticker, fetched_at, unnest(bar_times)[1:10]::DATE AS date,
           generate_subscripts(bar_times, 1) AS place,
           unnest(series[list_position(metrics, 'open')].cells) AS open,
           unnest(series[list_position(metrics, 'high')].cells) AS high,
           unnest(series[list_position(metrics, 'low')].cells) AS low,
           unnest(series[list_position(metrics, 'close')].cells) AS close,
           unnest(series[coalesce(list_position(metrics, 'adjusted_close'),
                                  list_position(metrics, 'adj_close'),
                                  list_position(metrics, 'adjclose'))].cells) AS adjusted_close,
           unnest(series[list_position(metrics, 'volume')].cells) AS volume
    FROM named
), typed AS (
    SELECT date, ticker,
           try_cast(printf('%.4f', COLUMNS('open|high|low|close')) AS DECIMAL(14, 4)),
           try_cast(trunc(volume) AS BIGINT) AS volume, place, fetched_at::DATE - date AS age
    FROM cells
)
SELECT *, coalesce(open, high, low, close, volume) IS NOT NULL AS is_bar
FROM typed
WHERE age BETWEEN 1 AND 1825
