WITH bars AS (
    SELECT *, max(ticks) OVER (PARTITION BY ticker ORDER BY date) AS peak
    FROM (${daily_bars})
    WHERE close > 0
), troughs AS (
    SELECT ticker, peak, (1 - ticks / peak) * 100 AS max_drawdown_pct,
           CASE WHEN ticks < peak THEN date END AS trough_date
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ticks / peak, date) = 1
)
SELECT ticker, max_drawdown_pct,
       min(date) FILTER (date < trough_date AND ticks = t.peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND ticks >= t.peak) AS recovery_date
FROM troughs AS t JOIN bars USING (ticker)
GROUP BY ticker, max_drawdown_pct, trough_date
