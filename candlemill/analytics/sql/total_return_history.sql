WITH RECURSIVE actions AS (
    SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker,
                      upper(trim(new_ticker, ' ')) AS new_ticker)
    FROM corporate_actions
), prices AS (
    SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker) FROM raw_prices WHERE close IS NOT NULL
), walk(ticker, date, symbol, since) AS (
    SELECT ticker, date, ticker, date
    FROM (SELECT ticker, date FROM prices UNION SELECT ticker, ex_date FROM actions)
    UNION ALL
    SELECT walk.ticker, date, first(new_ticker ORDER BY ex_date, action_id), min(ex_date)
    FROM walk JOIN actions ON actions.ticker = symbol AND ex_date > since
    WHERE kind = 'rename' AND new_ticker <> symbol
    GROUP BY walk.ticker, date
), ends AS (
    SELECT ticker, date, arg_max(symbol, since) AS symbol FROM walk GROUP BY ticker, date
), moved_prices AS (
    SELECT * REPLACE (symbol AS ticker), prices.ticker AS traded_as
    FROM prices JOIN ends USING (ticker, date)
    QUALIFY id = max(id) OVER (PARTITION BY symbol, date)
), moved_actions AS (
    SELECT action_id, symbol AS ticker, ex_date, kind, amount
    FROM actions JOIN ends ON ends.ticker = actions.ticker AND date = ex_date
), adjusted AS (
    WITH raw_prices AS (FROM moved_prices), corporate_actions AS (FROM moved_actions)
    FROM (${adjust_for_splits_dividends})
)
SELECT ticker, date, traded_as, a.close, a.adjusted_close,
       100 * a.adjusted_close
           / nullif(first(a.adjusted_close) OVER (PARTITION BY ticker ORDER BY date), 0)
           AS total_return_index
FROM adjusted AS a JOIN moved_prices USING (ticker, date)
