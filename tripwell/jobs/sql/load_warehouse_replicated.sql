WITH staged AS (
    SELECT * FROM served_trips
    WHERE has_key OR NOT is_metered
    QUALIFY NOT is_metered OR row_number() OVER (
        PARTITION BY category, vendor_id, pickup_at, dropoff_at ORDER BY file_month DESC, row_id DESC) = 1
)
SELECT category, file_month, if(is_metered, 'replicated_merge_tree', 'merge_tree') AS table_engine,
       CASE category
           WHEN 'yellow' THEN 'vendor_id,tpep_pickup_datetime,tpep_dropoff_datetime'
           WHEN 'green' THEN 'vendor_id,lpep_pickup_datetime,lpep_dropoff_datetime'
           ELSE ''
       END AS sort_key,
       count(*) AS staged_rows, 'scripted' AS outcome
FROM staged
GROUP BY ALL
