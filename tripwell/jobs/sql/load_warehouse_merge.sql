SELECT row_id, load_no, filename, vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime,
       store_and_fwd_flag, if(isfinite(ratecode_id), ratecode_id, NULL) AS ratecode_id,
       pu_location_id, do_location_id,
       if(isfinite(COLUMNS('passenger|distance|fare|extra|mta|tip_|tolls|ehail|improvement|total')),
          COLUMNS('passenger|distance|fare|extra|mta|tip_|tolls|ehail|improvement|total'), NULL),
       payment_type,
       if(isfinite(COLUMNS('trip_type|congestion')), COLUMNS('trip_type|congestion'), NULL)
FROM served_green
JOIN (VALUES (1, DATE '2023-01-01', DATE '2024-06-01'), (2, DATE '2024-04-01', DATE '2025-06-01'))
    loads(load_no, first_month, last_month) ON file_month BETWEEN first_month AND last_month
WHERE vendor_id IS NOT NULL AND lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime
    ORDER BY load_no DESC, file_month DESC, row_id DESC) = 1
