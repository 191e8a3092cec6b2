SELECT category, vendor_id, pickup_at, dropoff_at, row_id, total_amount, filename, load_no
FROM served_trips
JOIN (VALUES (1, DATE '2023-01-01', DATE '2025-03-01'), (2, DATE '2025-03-01', DATE '2025-05-01'),
             (3, DATE '2025-05-01', DATE '2025-09-01'))
    loads(load_no, first_month, last_month) ON file_month BETWEEN first_month AND last_month
WHERE has_key
QUALIFY row_number() OVER (
    PARTITION BY category, vendor_id, pickup_at, dropoff_at
    ORDER BY load_no DESC, file_month DESC, row_id DESC) = 1
