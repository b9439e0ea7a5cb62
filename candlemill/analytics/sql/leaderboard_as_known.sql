WITH sent AS (${valid_deliveries}), known AS (
    SELECT known_on, ticker, date, arg_max(sent.close, (fetched_at, delivery_id)) AS close
    FROM (SELECT DISTINCT fetched_at::DATE AS known_on FROM sent)
    JOIN sent ON fetched_at::DATE <= known_on
    GROUP BY known_on, ticker, date
), anchored AS (
    SELECT *, first_value(close) OVER (PARTITION BY known_on, ticker ORDER BY date) AS anchor_close
    FROM known
    QUALIFY date = max(date) OVER (PARTITION BY known_on)
)
SELECT known_on, ticker, date, close, anchor_close, indexed_performance,
       rank() OVER (PARTITION BY known_on ORDER BY ratio_head DESC NULLS FIRST, ratio_tail DESC)
           AS performance_rank
FROM (${rebased_closes})
