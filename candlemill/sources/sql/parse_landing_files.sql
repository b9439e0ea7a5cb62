SELECT file_id, line_no, date, ticker, open, high, low, close, adjusted_close, volume
FROM (${parsed_lines})
WHERE reason IS NULL
