WITH ranges AS (
    SELECT ticker, date, (high - low)::DECIMAL(15, 4) AS intraday_range,
           sum(high - low) OVER w AS total, count(*) OVER w AS n
    FROM (${daily_bars})
    WHERE high >= low
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, date, intraday_range, total / 30 AS baseline_range,
       intraday_range / baseline_range AS range_ratio
FROM ranges
WHERE n = 30 AND total > 0 AND 10 * intraday_range >= total
