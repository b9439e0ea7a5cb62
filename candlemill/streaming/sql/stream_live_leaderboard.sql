WITH anchored AS (
    SELECT ticker, min(date) AS anchor_date, arg_min(w.close, date) AS anchor_close,
           max(date) AS last_date, arg_max(w.close, date) AS close
    FROM (${latest_bar_wins}) AS w
    GROUP BY ticker
)
SELECT ticker, anchor_date, anchor_close, last_date, close AS last_close, indexed_performance,
       rank() OVER (ORDER BY ratio_head DESC NULLS FIRST, ratio_tail DESC) AS performance_rank
FROM (${rebased_closes})
