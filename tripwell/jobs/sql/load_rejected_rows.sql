SELECT row_id, filename,
       concat_ws(',',
           if(vendor_id IS NULL, 'vendor_id', NULL),
           if(lpep_pickup_datetime IS NULL, 'lpep_pickup_datetime', NULL),
           if(lpep_dropoff_datetime IS NULL, 'lpep_dropoff_datetime', NULL)) AS null_key_columns,
       total_amount
FROM served_green
WHERE null_key_columns <> ''
