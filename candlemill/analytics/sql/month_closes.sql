SELECT ticker, date_trunc('month', date)::DATE AS month_start, arg_max(b.ticks, date) AS ticks
FROM (${daily_bars}) AS b
WHERE close > 0
GROUP BY 1, 2
