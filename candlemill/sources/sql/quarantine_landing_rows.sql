SELECT file_id, line_no, file_name, reason, line_text
FROM (${parsed_lines})
WHERE reason IS NOT NULL
