SELECT ticker, date,
       CASE WHEN s.close IS NULL THEN 'not_stored' WHEN d.close IS NULL THEN 'not_delivered'
            WHEN s.close <> d.close THEN 'close_differs' ELSE 'volume_differs' END AS finding,
       s.close AS stored_close, d.close AS delivered_close,
       s.volume AS stored_volume, d.volume AS delivered_volume
FROM (${daily_bars}) AS s FULL JOIN (${latest_bar_wins}) AS d USING (ticker, date)
WHERE s.close IS DISTINCT FROM d.close OR s.volume IS DISTINCT FROM d.volume
