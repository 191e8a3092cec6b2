WITH steps AS (
    SELECT category, unnest([pickup_at, dropoff_at]) AS instant, unnest([1, -1]) AS step
    FROM all_trips
    WHERE dropoff_at > pickup_at
),
pickups AS (
    SELECT category, instant, sum(step) OVER (PARTITION BY category ORDER BY instant) AS under_way
    FROM steps
    QUALIFY step = 1
)
SELECT category, instant::DATE AS pickup_date, count(*) AS trips, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM pickups
GROUP BY ALL
