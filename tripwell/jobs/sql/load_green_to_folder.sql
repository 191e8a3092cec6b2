SELECT row_id, load_no, t.* EXCLUDE (row_id, file_month)
FROM served_green t
JOIN (VALUES (1, DATE '2024-01-01', DATE '2025-06-01'), (2, DATE '2023-01-01', DATE '2024-03-01'))
    loads(load_no, first_month, last_month) ON file_month BETWEEN first_month AND last_month
WHERE vendor_id IS NOT NULL AND lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime
    ORDER BY load_no DESC, file_month DESC, row_id DESC) = 1
