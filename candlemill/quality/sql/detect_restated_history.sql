WITH bars AS (${daily_bars}), scales AS (
    SELECT ticker, count(*) AS common_days,
           median((d.close * 10000)::HUGEINT / b.ticks) AS factor, min(date) AS seam_date
    FROM bars AS b JOIN (${downloaded_closes}) AS d USING (ticker, date)
    WHERE age <= 365 AND b.close > 0 AND d.close > 0
    GROUP BY ticker
)
SELECT *,
       (SELECT count(*) FROM bars WHERE ticker = scales.ticker AND date < seam_date) AS stale_bars
FROM scales
WHERE common_days >= 5 AND (factor < 0.995 OR factor > 1.005)
