WITH rules AS (
    SELECT id, date, ticker,
           close IS NULL AS null_close,
           volume IS NULL AS null_volume,
           open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS nonpositive_price,
           volume < 0 AS negative_volume,
           high < low AS high_below_low,
           low <= high AND (open < low OR open > high) AS open_outside_range,
           low <= high AND (close < low OR close > high) AS close_outside_range,
           date IN (SELECT date FROM market_calendar WHERE NOT is_open) AS closed_day
    FROM raw_prices
)
SELECT id, rule_name, date, ticker
FROM (UNPIVOT rules ON COLUMNS(* EXCLUDE (id, date, ticker)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
