SELECT grain, ticker, date_trunc(grain, date)::DATE AS period_start,
       first(b.open ORDER BY date) FILTER (b.open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
       sum(volume)::DECIMAL(38, 0) AS volume, count(*) AS bar_count
FROM (${daily_bars}) AS b, unnest(['week', 'month']) AS g(grain)
GROUP BY 1, 2, 3
