SELECT ticker, list(date::VARCHAR ORDER BY date, place) AS dates,
       list(close ORDER BY date, place) AS close,
       list(coalesce(volume, 0) ORDER BY date, place) AS volume
FROM (${frame_rows})
WHERE is_bar
GROUP BY ticker
