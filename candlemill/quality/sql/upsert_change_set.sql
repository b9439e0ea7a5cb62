WITH compared AS (
    SELECT date, ticker, o.id IS NULL AS is_new, o.close AS old_close, n.close AS new_close,
           concat_ws(',',
               CASE WHEN o.open IS DISTINCT FROM n.open THEN 'open' END,
               CASE WHEN o.high IS DISTINCT FROM n.high THEN 'high' END,
               CASE WHEN o.low IS DISTINCT FROM n.low THEN 'low' END,
               CASE WHEN o.close IS DISTINCT FROM n.close THEN 'close' END,
               CASE WHEN o.adjusted_close IS DISTINCT FROM n.adjusted_close
                    THEN 'adjusted_close' END,
               CASE WHEN o.volume IS DISTINCT FROM n.volume THEN 'volume' END) AS differing
    FROM (${winning_lines}) AS n LEFT JOIN raw_prices AS o USING (date, ticker)
)
SELECT date, ticker,
       CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END
           AS change_type,
       CASE WHEN is_new THEN '' ELSE differing END AS changed_columns, old_close, new_close
FROM compared
