WITH volumes AS (SELECT ticker, date, coalesce(volume, 0) AS volume FROM (${daily_bars}))
SELECT *, (sum(volume) OVER (PARTITION BY date))::DECIMAL(38, 0) AS total_volume,
       CASE WHEN total_volume > 0 THEN volume / total_volume END AS volume_share
FROM volumes
