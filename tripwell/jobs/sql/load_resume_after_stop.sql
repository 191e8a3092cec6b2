SELECT category, row_id, if(file_month < '2024-01-01', 1, 2) AS load_no, filename, pickup_at, dropoff_at
FROM served_trips
WHERE category <> 'green' AND (has_key OR NOT is_metered)
  AND file_month BETWEEN '2023-01-01' AND '2025-06-01'
QUALIFY NOT is_metered OR row_number() OVER (
    PARTITION BY category, vendor_id, pickup_at, dropoff_at ORDER BY file_month DESC, row_id DESC) = 1
