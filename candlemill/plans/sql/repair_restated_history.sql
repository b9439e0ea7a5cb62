WITH bars AS (
    SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker) FROM raw_prices
    WHERE close IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY upper(trim(ticker, ' ')), date)
), fresh AS (
    SELECT * FROM (${downloaded_closes}) WHERE age <= 365
), pairs AS (
    SELECT ticker, list({'n': (f.close * 10000)::HUGEINT, 'd': (b.close * 10000)::HUGEINT}
                        ORDER BY f.close / b.close) AS ratios,
           ratios[(count(*) + 1) // 2] AS low, ratios[count(*) // 2 + 1] AS high
    FROM fresh AS f JOIN bars AS b USING (ticker, date)
    WHERE f.close > 0 AND b.close > 0
        AND ticker IN (SELECT ticker FROM (${detect_restated_history}))
    GROUP BY ticker
), factors AS (
    SELECT ticker, ((low.n * high.d + high.n * low.d) * 1000000 + low.d * high.d)
                   // (2 * low.d * high.d) AS millionths
    FROM pairs
), repaired AS (
    SELECT *, 'downloaded' AS action FROM fresh
    UNION ALL BY NAME
    SELECT date, ticker, volume, 'rescaled' AS action,
           try_cast(COLUMNS('open|high|low|close')::DECIMAL(30, 4) * (millionths * 0.000001)
                    AS DECIMAL(14, 4))
    FROM bars JOIN factors USING (ticker) ANTI JOIN fresh USING (ticker, date)
)
SELECT date, ticker, r.open, r.high, r.low, r.close,
       coalesce(r.adjusted_close, r.close) AS adjusted_close, r.volume, action,
       (millionths * 0.000001)::DECIMAL(26, 6) AS factor, b.close AS old_close
FROM repaired AS r JOIN factors USING (ticker) LEFT JOIN bars AS b USING (ticker, date)
