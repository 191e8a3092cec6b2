SELECT row_id, filename, vendor_id::DOUBLE AS vendor_id,
       TRY_CAST(if(ratecode_id = floor(ratecode_id), ratecode_id, NULL) AS BIGINT) AS ratecode_id,
       extra, tolls_amount, trip_distance, pu_location_id::DOUBLE AS pu_location_id,
       do_location_id, passenger_count, total_amount, fare_amount,
       improvement_surcharge, cbd_congestion_fee, congestion_surcharge, mta_tax,
       TRY_CAST(regexp_extract(store_and_fwd_flag, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
           AS store_and_fwd_flag,
       payment_type, tip_amount, lpep_pickup_datetime, lpep_dropoff_datetime,
       TRY_CAST(if(trip_type = floor(trip_type), trip_type, NULL) AS BIGINT) AS trip_type,
       NULL::DOUBLE AS ehale_fee
FROM served_green
WHERE vendor_id IS NOT NULL AND lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor_id::DOUBLE, lpep_pickup_datetime, lpep_dropoff_datetime
    ORDER BY file_month DESC, row_id DESC) = 1
