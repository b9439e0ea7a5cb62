WITH anchored AS (SELECT * FROM (${staging_prices}) JOIN (${ticker_anchors}) USING (ticker))
SELECT date, ticker, close, anchor_close, indexed_performance, cumulative_return_pct,
       rank() OVER (PARTITION BY date ORDER BY ratio_head DESC NULLS FIRST, ratio_tail DESC)
           AS rank_on_date
FROM (${rebased_closes})
