WITH loads(category, load_no, first_month) AS (
    VALUES ('yellow', 1, DATE '2023-01-01'), ('green', 1, DATE '2023-01-01'),
           ('fhv', 1, DATE '2023-01-01'), ('yellow', 2, DATE '2024-07-01'), ('fhv', 3, DATE '2025-05-01')
),
last_load_with_files AS (
    SELECT category, load_no, file_month
    FROM loads JOIN served USING (category)
    WHERE file_month BETWEEN first_month AND '2025-06-01'
    QUALIFY load_no = max(load_no) OVER (PARTITION BY category)
)
SELECT category, row_id, load_no, filename, pickup_at, dropoff_at
FROM served_trips JOIN last_load_with_files USING (category, file_month)
