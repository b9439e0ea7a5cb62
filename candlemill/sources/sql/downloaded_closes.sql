SELECT * FROM (${frame_rows})
WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY place DESC) = 1
