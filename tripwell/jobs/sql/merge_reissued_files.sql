SELECT edition AS load_no, * EXCLUDE (edition)
FROM yellow_editions
WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime
    ORDER BY edition DESC, file_month DESC, row_id DESC) = 1
