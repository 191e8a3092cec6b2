SELECT load_no, row_id, filename, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       pu_location_id, total_amount
FROM served_yellow
JOIN (VALUES (1, DATE '2023-01-01', DATE '2024-06-01'), (2, DATE '2024-04-01', DATE '2025-06-01'))
    loads(load_no, first_month, last_month) ON file_month BETWEEN first_month AND last_month
