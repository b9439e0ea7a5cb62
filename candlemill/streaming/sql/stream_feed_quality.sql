SELECT date_trunc('hour', d.fetched_at) AS hour_start, count(*) AS deliveries,
       count(*) - count(v.close) AS invalid_rows, count(v.close) - count(v.volume) AS null_volumes,
       count(DISTINCT v.ticker) AS ticker_count, max(v.date) AS newest_date
FROM (SELECT DISTINCT delivery_id, fetched_at FROM bar_deliveries) AS d
LEFT JOIN (${valid_deliveries}) AS v USING (delivery_id)
GROUP BY 1
