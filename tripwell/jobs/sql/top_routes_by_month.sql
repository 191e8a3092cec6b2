SELECT category, pickup_month,
       row_number() OVER (
           PARTITION BY category, pickup_month ORDER BY count(*) DESC, pickup_zone, dropoff_zone)::INTEGER
           AS route_rank,
       pickup_zone, dropoff_zone, p.zone_name AS pickup_name, d.zone_name AS dropoff_name,
       count(*) AS trips
FROM all_trips
JOIN zones p ON p.location_id = pickup_zone
JOIN zones d ON d.location_id = dropoff_zone
WHERE pickup_at IS NOT NULL
GROUP BY category, pickup_month, pickup_zone, dropoff_zone, p.zone_name, d.zone_name
QUALIFY route_rank <= 10
