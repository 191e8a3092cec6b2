WITH green AS (
    SELECT *, date_diff('month', DATE '2023-01-01', file_month) // 6 + 1 AS load_no
    FROM served_trips
    WHERE category = 'green' AND file_month BETWEEN '2023-01-01' AND '2025-06-01'
),
loads AS (
    SELECT load_no, count(row_id) AS rows_read, count(*) FILTER (NOT has_key) AS null_key_rows
    FROM generate_series(1, 5) AS half_years(load_no) LEFT JOIN green USING (load_no)
    GROUP BY ALL
),
stored_keys AS (
    SELECT min(load_no) AS since
    FROM green JOIN loads USING (load_no)
    WHERE null_key_rows = 0
    GROUP BY vendor_id, pickup_at, dropoff_at
)
SELECT load_no::INTEGER AS load_no, if(null_key_rows = 0, 'loaded', 'refused') AS outcome,
       rows_read, null_key_rows,
       (SELECT count(*) FROM stored_keys WHERE since <= loads.load_no) AS table_rows
FROM loads
