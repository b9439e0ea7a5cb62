WITH recent AS (
    SELECT ticker, date, close FROM (${daily_bars})
    QUALIFY date > max(date) OVER () - INTERVAL 12 MONTH
), anchored AS (
    SELECT *, first_value(date) OVER w AS anchor_date, first_value(close) OVER w AS anchor_close
    FROM recent
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY date = max(date) OVER () AND anchor_close > 0
)
SELECT ticker, anchor_date, anchor_close, close, cumulative_return_pct AS return_pct,
       rank() OVER (ORDER BY ratio_head DESC, ratio_tail DESC) AS performance_rank
FROM (${rebased_closes})
