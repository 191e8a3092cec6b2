SELECT undone_load, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, edition AS load_no,
       row_id, file_month, passenger_count, do_location_id, tip_amount, total_amount
FROM yellow_editions JOIN (VALUES (2), (3)) AS undos (undone_load) ON edition < undone_load
WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY undone_load, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime
    ORDER BY edition DESC, file_month DESC, row_id DESC) = 1
