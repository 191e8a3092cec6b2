WITH routes AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS trips,
           list_sort(list(date_diff('microsecond', pickup_at, dropoff_at) / 1e6)) AS durations
    FROM all_trips
    WHERE category = 'yellow' AND dropoff_at > pickup_at
      AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_zone, dropoff_zone, trips, durations[(trips + 1) // 2] AS p50_seconds,
       durations[(9 * trips + 9) // 10] AS p90_seconds, durations[trips] AS max_seconds
FROM routes
