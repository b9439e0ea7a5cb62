WITH bars AS (${daily_bars}), anchored AS (
    SELECT range_name, ticker, date, close,
           first_value(date) OVER w AS anchor_date, first_value(close) OVER w AS anchor_close
    FROM bars, (VALUES ('1Y', 12), ('2Y', 24), ('ALL', NULL)) AS r(range_name, n)
    WHERE n IS NULL OR date > (SELECT max(date) FROM bars) - to_months(n)
    WINDOW w AS (PARTITION BY range_name, ticker ORDER BY date)
)
SELECT range_name, ticker, date, anchor_date, anchor_close, indexed_performance
FROM (${rebased_closes})
