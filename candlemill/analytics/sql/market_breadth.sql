WITH moves AS (
    SELECT *, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS gain
    FROM (${bar_averages})
)
SELECT date, count(*) AS ticker_count, count(*) FILTER (gain > 0) AS advancers,
       count(*) FILTER (gain < 0) AS decliners, count(*) FILTER (gain = 0) AS unchanged,
       count(*) FILTER (window_30d_rows = 30 AND close > sma_30d) AS above_sma_30d,
       (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM moves
GROUP BY date
