SELECT * EXCLUDE (file_month)
FROM served_green
WHERE vendor_id IS NOT NULL AND lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime
    ORDER BY file_month DESC, row_id DESC) = 1
