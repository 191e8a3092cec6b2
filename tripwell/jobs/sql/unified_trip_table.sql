SELECT category, row_id, file_month, pickup_at, dropoff_at, pickup_zone, dropoff_zone,
       p.borough AS pickup_borough, d.borough AS dropoff_borough, miles, fare, tip
FROM all_trips
LEFT JOIN zones p ON p.location_id = pickup_zone
LEFT JOIN zones d ON d.location_id = dropoff_zone
WHERE has_key OR NOT is_metered
QUALIFY NOT is_metered OR row_number() OVER (
    PARTITION BY category, vendor_id, pickup_at, dropoff_at ORDER BY file_month DESC, row_id DESC) = 1
