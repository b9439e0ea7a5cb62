WITH split AS (
    SELECT *, regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS lines
    FROM landing_files
    WHERE file_name LIKE '%.csv'
), numbered AS (
    SELECT file_id, batch_ts, file_name,
           unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM split
), cut AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
              AS fields
    FROM numbered
    WHERE line_text <> ''
)
SELECT *, row_number() OVER w = 1 AS is_header,
       first_value([translate(lower(trim(f)), ' -', '__') FOR f IN fields]) OVER w AS header_names
FROM cut
WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
