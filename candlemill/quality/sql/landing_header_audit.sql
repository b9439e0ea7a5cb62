WITH layouts AS (
    SELECT header_names, count(*) AS file_count, min(batch_ts) AS first_seen,
           [n FOR n IN ['adjusted_close', 'adj_close', 'adjclose', 'close']
            IF list_contains(header_names, n)][1] AS adjusted_source,
           ['date', 'ticker', 'open', 'high', 'low', 'close', 'volume'] AS expected
    FROM (${landing_lines})
    WHERE is_header
    GROUP BY header_names
)
SELECT concat_ws(',', header_names) AS header, file_count, first_seen, adjusted_source,
       concat_ws(',', [n FOR n IN expected IF NOT list_contains(header_names, n)])
           AS missing_columns,
       concat_ws(',', [n FOR n IN header_names IF NOT list_contains(expected, n)
                       AND n IS DISTINCT FROM adjusted_source]) AS ignored_columns
FROM layouts
