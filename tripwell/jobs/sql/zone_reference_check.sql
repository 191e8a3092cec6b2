WITH uses AS (
    SELECT category, file_month, unnest(['pickup', 'dropoff']) AS trip_end,
           unnest([pickup_zone, dropoff_zone]) AS location_id
    FROM all_trips
),
counts AS (
    SELECT category, trip_end, location_id, count(*) AS trips, min(file_month) AS first_file_month,
           max(file_month) AS last_file_month,
           count(*) / sum(count(*)) OVER (PARTITION BY category, trip_end) AS category_share
    FROM uses
    GROUP BY category, trip_end, location_id
)
SELECT * FROM counts ANTI JOIN zones USING (location_id)
