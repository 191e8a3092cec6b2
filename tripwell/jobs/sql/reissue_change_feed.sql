WITH editions AS (
    SELECT * RENAME (vendorid AS vendor_id, tpep_pickup_datetime AS pickup_at,
                     tpep_dropoff_datetime AS dropoff_at)
    FROM (SELECT 1 AS edition, * FROM yellow_trips UNION ALL SELECT 2, * FROM yellow_reissues)
    WHERE file_month IN (SELECT file_month FROM yellow_reissues)
      AND vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY edition, file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime)
)
SELECT file_month, vendor_id, pickup_at, dropoff_at,
       CASE WHEN o.row_id IS NULL THEN 'inserted' WHEN n.row_id IS NULL THEN 'deleted' ELSE 'updated' END
           AS change_kind,
       if(change_kind = 'updated', concat_ws(',',
           if(o.airport_fee IS DISTINCT FROM n.airport_fee, 'airport_fee', NULL),
           if(o.cbd_congestion_fee IS DISTINCT FROM n.cbd_congestion_fee, 'cbd_congestion_fee', NULL),
           if(o.congestion_surcharge IS DISTINCT FROM n.congestion_surcharge, 'congestion_surcharge', NULL),
           if(o.dolocationid IS DISTINCT FROM n.dolocationid, 'dolocationid', NULL),
           if(o.extra IS DISTINCT FROM n.extra, 'extra', NULL),
           if(o.fare_amount IS DISTINCT FROM n.fare_amount, 'fare_amount', NULL),
           if(o.improvement_surcharge IS DISTINCT FROM n.improvement_surcharge, 'improvement_surcharge', NULL),
           if(o.mta_tax IS DISTINCT FROM n.mta_tax, 'mta_tax', NULL),
           if(o.passenger_count IS DISTINCT FROM n.passenger_count, 'passenger_count', NULL),
           if(o.payment_type IS DISTINCT FROM n.payment_type, 'payment_type', NULL),
           if(o.pulocationid IS DISTINCT FROM n.pulocationid, 'pulocationid', NULL),
           if(o.ratecodeid IS DISTINCT FROM n.ratecodeid, 'ratecodeid', NULL),
           if(o.store_and_fwd_flag IS DISTINCT FROM n.store_and_fwd_flag, 'store_and_fwd_flag', NULL),
           if(o.tip_amount IS DISTINCT FROM n.tip_amount, 'tip_amount', NULL),
           if(o.tolls_amount IS DISTINCT FROM n.tolls_amount, 'tolls_amount', NULL),
           if(o.total_amount IS DISTINCT FROM n.total_amount, 'total_amount', NULL),
           if(o.trip_distance IS DISTINCT FROM n.trip_distance, 'trip_distance', NULL)), NULL)
           AS changed_columns,
       o.row_id AS old_row_id, n.row_id AS new_row_id,
       o.total_amount AS old_total, n.total_amount AS new_total
FROM (SELECT * FROM editions WHERE edition = 1) o
FULL JOIN (SELECT * FROM editions WHERE edition = 2) n USING (file_month, vendor_id, pickup_at, dropoff_at)
WHERE changed_columns IS DISTINCT FROM ''
