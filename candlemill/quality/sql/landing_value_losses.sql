SELECT batch_ts, column_name, count(*) FILTER (field IS NULL) AS absent,
       count(*) FILTER (NOT is_number) AS not_numeric,
       count(*) FILTER (is_number AND v.parsed IS NULL) AS unfit, count(v.parsed) AS parsed
FROM (${landing_values}) AS v
GROUP BY batch_ts, column_name
