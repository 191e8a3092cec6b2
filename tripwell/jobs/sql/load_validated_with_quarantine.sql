WITH checked AS (
    SELECT *, concat_ws(',',
        if(do_location_id > 0, NULL, 'do_location_id'),
        if(fare_amount > 0 AND NOT isnan(fare_amount), NULL, 'fare_amount'),
        if(passenger_count > 0 AND NOT isnan(passenger_count), NULL, 'passenger_count'),
        if(pu_location_id > 0, NULL, 'pu_location_id'),
        if(ratecode_id > 0 AND isfinite(ratecode_id) AND ratecode_id = floor(ratecode_id),
           NULL, 'ratecode_id'),
        if(total_amount > 0 AND NOT isnan(total_amount), NULL, 'total_amount'),
        if(tpep_dropoff_datetime IS NULL, 'tpep_dropoff_datetime', NULL),
        if(tpep_pickup_datetime IS NULL, 'tpep_pickup_datetime', NULL),
        if(trip_distance > 0 AND NOT isnan(trip_distance), NULL, 'trip_distance'),
        if(vendor_id > 0, NULL, 'vendor_id')) AS violations
    FROM served_yellow
    WHERE file_month BETWEEN '2023-01-01' AND '2025-06-01'
)
SELECT row_id, filename,
       CASE WHEN violations <> '' THEN 'quarantined'
            WHEN row_number() OVER (
                PARTITION BY violations, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime
                ORDER BY file_month DESC, row_id DESC) = 1 THEN 'loaded'
            ELSE 'superseded'
       END AS outcome,
       violations
FROM checked
