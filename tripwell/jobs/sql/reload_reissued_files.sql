SELECT edition AS load_no, row_id, file_month, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       do_location_id, tip_amount, total_amount
FROM yellow_editions
QUALIFY edition = max(edition) OVER (PARTITION BY file_month)
