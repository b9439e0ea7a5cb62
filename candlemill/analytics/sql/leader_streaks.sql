WITH kept AS (
    SELECT *, first_value(ticks) OVER (PARTITION BY ticker ORDER BY date) AS anchor
    FROM (${daily_bars})
    QUALIFY anchor > 0
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY date ORDER BY ticks / anchor DESC) AS place,
           place <= ceil(count(*) OVER (PARTITION BY date) / 10) AS leads
    FROM kept
), runs AS (
    SELECT *, count(*) FILTER (NOT leads) OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM ranked
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS bar_count,
       min(place) AS best_rank, max(date) = (SELECT max(date) FROM kept) AS ongoing
FROM runs
WHERE leads
GROUP BY ticker, run
