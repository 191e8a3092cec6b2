WITH heads AS (
    SELECT * FROM served_trips
    WHERE file_month BETWEEN '2023-01-01' AND '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY category, file_month ORDER BY row_id) <= 10
)
SELECT category, row_id, filename, pickup_at, dropoff_at
FROM heads
WHERE has_key OR NOT is_metered
QUALIFY NOT is_metered OR row_number() OVER (
    PARTITION BY category, vendor_id, pickup_at, dropoff_at ORDER BY file_month DESC, row_id DESC) = 1
