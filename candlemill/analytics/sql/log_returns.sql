SELECT ticker, date, ln(ticks / previous) AS log_return
FROM (
    SELECT *, lag(ticks) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM (${daily_bars})
)
WHERE ticks > 0 AND previous > 0
