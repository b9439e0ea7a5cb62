WITH lines AS (
    SELECT file_id, line_no, ticker, reason,
           rank() OVER (PARTITION BY date, ticker, reason
                        ORDER BY batch_ts DESC, file_name DESC, line_no DESC) = 1 AS is_last
    FROM (${parsed_lines})
)
SELECT file_id, file_name,
       CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored'
            WHEN count(line_no) = count(reason) THEN 'skipped' ELSE 'loaded' END AS status,
       arg_min(lines.ticker, line_no) FILTER (reason IS NULL) AS ticker,
       count(line_no) AS data_lines, count(line_no) - count(reason) AS accepted_rows,
       count(reason) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND is_last) AS surviving_rows
FROM landing_files LEFT JOIN lines USING (file_id)
GROUP BY file_id, file_name
