WITH checked AS (
    SELECT row_id, file_month, concat_ws(',',
        if(dolocationid > 0, NULL, 'dolocationid'),
        if(fare_amount > 0 AND NOT isnan(fare_amount), NULL, 'fare_amount'),
        if(lpep_dropoff_datetime IS NULL, 'lpep_dropoff_datetime', NULL),
        if(lpep_pickup_datetime IS NULL, 'lpep_pickup_datetime', NULL),
        if(pulocationid > 0, NULL, 'pulocationid'),
        if(total_amount > 0 AND NOT isnan(total_amount), NULL, 'total_amount'),
        if(trip_distance > 0 AND NOT isnan(trip_distance), NULL, 'trip_distance'),
        if(trip_type > 0 AND isfinite(trip_type) AND trip_type = floor(trip_type), NULL, 'trip_type'),
        if(vendorid > 0, NULL, 'vendorid')) AS violations
    FROM green_trips
)
SELECT row_id, file_month, if(violations = '', 'accepted', 'quarantined') AS outcome, violations
FROM checked
