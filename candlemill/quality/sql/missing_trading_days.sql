WITH open_days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_number FROM market_calendar WHERE is_open
), missed AS (
    SELECT ticker, date, day_number - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM (${forward_filled_closes}) JOIN open_days USING (date)
    WHERE is_filled
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM missed
GROUP BY ticker, run
