WITH stored AS (
    SELECT *, has_key OR NOT is_metered AS kept FROM served_trips
    QUALIFY NOT (is_metered AND has_key) OR row_number() OVER (
        PARTITION BY category, vendor_id, pickup_at, dropoff_at ORDER BY file_month DESC, row_id DESC) = 1
)
SELECT category, file_month, count(*) FILTER (kept) AS trips, count(*) FILTER (NOT kept) AS rejected_rows,
       min(pickup_at) FILTER (kept) AS first_pickup_at, max(pickup_at) FILTER (kept) AS last_pickup_at
FROM stored
GROUP BY category, file_month
