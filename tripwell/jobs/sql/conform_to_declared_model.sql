SELECT row_id, file_month, vendorid::DOUBLE AS vendor_id,
       TRY_CAST(if(ratecodeid = floor(ratecodeid), ratecodeid, NULL) AS BIGINT) AS ratecode_id,
       extra, tolls_amount, trip_distance, pulocationid::DOUBLE AS pu_location_id,
       dolocationid AS do_location_id, passenger_count, total_amount, fare_amount,
       improvement_surcharge, cbd_congestion_fee, congestion_surcharge, mta_tax,
       TRY_CAST(regexp_extract(store_and_fwd_flag, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
           AS store_and_fwd_flag,
       payment_type, tip_amount, lpep_pickup_datetime, lpep_dropoff_datetime,
       TRY_CAST(if(trip_type = floor(trip_type), trip_type, NULL) AS BIGINT) AS trip_type,
       NULL::DOUBLE AS ehale_fee
FROM green_trips
