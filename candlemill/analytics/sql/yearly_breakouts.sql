WITH extremes AS (
    SELECT ticker, date, close,
           max({'price': close, 'day': date}) OVER w AS highest,
           max({'price': -close, 'day': date}) OVER w AS lowest,
           date - min(date) OVER (PARTITION BY ticker) AS age
    FROM (${daily_bars})
    WINDOW w AS (PARTITION BY ticker ORDER BY date
                 RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT ticker, date, 'high' AS direction, close,
       highest.price AS previous_extreme, highest.day AS previous_extreme_date
FROM extremes
WHERE age >= 365 AND close > highest.price
UNION ALL
SELECT ticker, date, 'low', close, -lowest.price, lowest.day
FROM extremes
WHERE age >= 365 AND close < -lowest.price
