WITH numbers AS (
    SELECT file_id, line_no,
           (max(parsed) FILTER (column_name = 'open'))::DECIMAL(14, 4) AS open,
           (max(parsed) FILTER (column_name = 'high'))::DECIMAL(14, 4) AS high,
           (max(parsed) FILTER (column_name = 'low'))::DECIMAL(14, 4) AS low,
           (max(parsed) FILTER (column_name = 'close'))::DECIMAL(14, 4) AS close,
           (max(parsed) FILTER (column_name = 'adjusted_close'))::DECIMAL(14, 4) AS adjusted_close,
           (max(parsed) FILTER (column_name = 'volume'))::BIGINT AS volume,
           max(field) FILTER (column_name = 'close') AS close_field
    FROM (${landing_values})
    GROUP BY file_id, line_no
), keyed AS (
    SELECT file_id, line_no, batch_ts, file_name, line_text,
           nullif(fields[list_position(header_names, 'ticker')], '') AS ticker,
           nullif(fields[list_position(header_names, 'date')], '') AS date_field,
           try_cast(regexp_extract(date_field, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS date
    FROM (${landing_lines})
)
SELECT *, CASE WHEN date_field IS NULL THEN 'missing_date'
               WHEN date IS NULL THEN 'bad_date'
               WHEN ticker IS NULL THEN 'missing_ticker'
               WHEN length(ticker) > 10 THEN 'long_ticker'
               WHEN close_field IS NULL THEN 'missing_close'
               WHEN close IS NULL THEN 'bad_close' END AS reason
FROM keyed JOIN numbers USING (file_id, line_no)
