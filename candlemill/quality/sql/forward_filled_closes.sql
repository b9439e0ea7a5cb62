WITH bars AS (${daily_bars}), expected AS (
    SELECT ticker, date
    FROM (SELECT ticker, min(date) AS since, max(date) AS till FROM bars GROUP BY ticker)
    JOIN market_calendar ON is_open AND date BETWEEN since AND till
)
SELECT e.ticker, e.date, b.close, b.date AS source_date, b.date < e.date AS is_filled
FROM expected AS e ASOF JOIN bars AS b ON e.ticker = b.ticker AND e.date >= b.date
