WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
    FROM (${watchlist_correlations})
    WHERE correlation >= 0.6
), reached(ticker, other) AS (
    SELECT ticker, ticker FROM (${watchlist_members}) SEMI JOIN (${daily_bars}) USING (ticker)
    UNION
    SELECT ticker, there FROM reached JOIN links ON here = other
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
