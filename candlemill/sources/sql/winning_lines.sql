SELECT * FROM (${parsed_lines})
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY date, ticker ORDER BY batch_ts DESC, file_name DESC, line_no DESC
) = 1
