SELECT ticker, count(*) AS row_count, count(line_no) AS loaded_rows, max(date) AS last_date,
       sum(loaded.close) AS close_sum, max(ingested_at) AS last_ingested_at
FROM (${load_landing_files}) AS loaded LEFT JOIN (${winning_lines}) USING (date, ticker)
GROUP BY ticker
