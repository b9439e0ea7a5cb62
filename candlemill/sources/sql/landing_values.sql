-- One row per data line and numeric column.
WITH picked AS (
    SELECT file_id, line_no, batch_ts, column_name,
           nullif(fields[CASE WHEN column_name <> 'adjusted_close'
                              THEN list_position(header_names, column_name)
                              ELSE coalesce(list_position(header_names, 'adjusted_close'),
                                            list_position(header_names, 'adj_close'),
                                            list_position(header_names, 'adjclose'),
                                            list_position(header_names, 'close')) END], '') AS field
    FROM (${landing_lines}),
         unnest(['open', 'high', 'low', 'close', 'adjusted_close', 'volume']) AS c(column_name)
    WHERE NOT is_header
), checked AS (
    SELECT *, regexp_full_match(field, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AS is_number,
           CASE WHEN is_number THEN try_cast(field AS DECIMAL(38, 18)) END AS number
    FROM picked
)
SELECT *, CASE WHEN column_name <> 'volume' THEN try_cast(round(number, 4) AS DECIMAL(14, 4))
               WHEN number = trunc(number) THEN try_cast(number AS BIGINT) END AS parsed
FROM checked
