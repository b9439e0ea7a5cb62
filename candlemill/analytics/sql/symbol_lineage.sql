WITH RECURSIVE renames AS (
    SELECT upper(trim(ticker, ' ')) AS source, upper(trim(new_ticker, ' ')) AS target,
           ex_date, action_id
    FROM corporate_actions
    WHERE kind = 'rename' AND source <> target
), walk(ticker, symbol, hops, since) AS (
    SELECT DISTINCT source, source, 0::BIGINT, '-infinity'::DATE FROM renames
    UNION ALL
    SELECT ticker, first(target ORDER BY ex_date, action_id), hops + 1, min(ex_date)
    FROM walk JOIN renames ON source = symbol AND ex_date > since
    GROUP BY ticker, hops
)
SELECT ticker, arg_max(symbol, walk.hops) AS final_ticker, max(walk.hops) AS hops,
       max(since) AS last_renamed_on
FROM walk
GROUP BY ticker
