WITH merged AS (
    SELECT * FROM all_trips
    WHERE has_key
    QUALIFY row_number() OVER (
        PARTITION BY category, vendor_id, pickup_at, dropoff_at ORDER BY file_month DESC, row_id DESC) = 1
)
SELECT category, pickup_month, pickup_zone, borough, zone_name, count(*) AS trips,
       coalesce(sum(TRY_CAST(fare::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS fares,
       coalesce(sum(TRY_CAST(tip::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS tips,
       coalesce(sum(TRY_CAST(tolls_amount::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS tolls,
       sum(total_money)::DECIMAL(28, 2) AS revenue
FROM merged LEFT JOIN zones ON location_id = pickup_zone
GROUP BY ALL
