WITH arrivals AS (
    SELECT * FROM landing_files
    WHERE file_name LIKE '%.csv'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY batch_ts, file_name)
), versions AS (
    SELECT file_id, batch_ts, file_name, if(lag(content) OVER w IS NULL, 'new', 'changed') AS status
    FROM arrivals
    WINDOW w AS (PARTITION BY file_name ORDER BY batch_ts)
    QUALIFY content IS DISTINCT FROM lag(content) OVER w
), lines AS (
    SELECT file_id, reason,
           row_number() OVER (
               PARTITION BY reason, date, ticker, batch_ts ORDER BY file_name DESC, line_no DESC
           ) = 1 AS wins,
           batch_ts > min(batch_ts) OVER (PARTITION BY reason, date, ticker)
               OR id IS NOT NULL AS was_stored
    FROM (${parsed_lines}) LEFT JOIN (${keyed_prices}) USING (date, ticker)
    WHERE file_id IN (SELECT file_id FROM versions)
), present AS (
    SELECT DISTINCT runs.batch_ts, file_name
    FROM (SELECT DISTINCT batch_ts FROM landing_files) AS runs
    JOIN versions ON versions.batch_ts <= runs.batch_ts
)
SELECT batch_ts, file_name, coalesce(status, 'unchanged') AS status,
       count(wins) FILTER (reason IS NULL) AS accepted_rows, count(reason) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND wins AND NOT was_stored) AS inserted_rows,
       count(*) FILTER (reason IS NULL AND wins AND was_stored) AS updated_rows,
       status IS NOT NULL AND accepted_rows = 0 AS warned
FROM present LEFT JOIN versions USING (batch_ts, file_name) LEFT JOIN lines USING (file_id)
GROUP BY batch_ts, file_name, status
