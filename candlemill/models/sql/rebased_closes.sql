-- Extends a relation "anchored" that has close and anchor_close.
-- ratio_head and ratio_tail are the exact ratio to 14 places and its next 15 places.
WITH scaled AS (
    SELECT *, (close * 10000)::HUGEINT AS c, nullif((anchor_close * 10000)::HUGEINT, 0) AS a
    FROM anchored
)
SELECT * EXCLUDE (c, a),
       ((2000000 * c + sign(c) * abs(a)) // (2 * a) * 0.0001)::DECIMAL(24, 4)
           AS indexed_performance,
       ((2000000 * (c - a) + sign(c - a) * abs(a)) // (2 * a) * 0.0001)::DECIMAL(24, 4)
           AS cumulative_return_pct,
       c * 100000000000000 // a AS ratio_head,
       c * 100000000000000 % a * 1000000000000000 // a AS ratio_tail
FROM scaled
