-- Without load_id, which differs from run to run.
WITH files AS (
    SELECT category, count(*) AS files FROM served
    WHERE file_month BETWEEN '2023-01-01' AND '2025-06-01' GROUP BY ALL
),
counts AS (
    SELECT category, count(*) AS scanned, count(*) FILTER (is_metered AND NOT has_key) AS rejected,
           count(DISTINCT (vendor_id, pickup_at, dropoff_at)) FILTER (has_key)
               + count(*) FILTER (NOT is_metered) AS written
    FROM served_trips
    WHERE file_month BETWEEN '2023-01-01' AND '2025-06-01' GROUP BY ALL
)
SELECT load_no, category, if(category IN ('yellow', 'green'), 'merge', 'append') AS write_mode,
       coalesce(files, 0) AS files_loaded, 30 - files_loaded AS files_skipped,
       coalesce(scanned, 0) AS rows_read, coalesce(rejected, 0) AS rows_rejected,
       coalesce(written, 0) AS rows_written,
       rows_written * if(write_mode = 'merge', 1, load_no) AS table_rows
FROM (SELECT category, unnest([1, 2]) AS load_no FROM categories)
LEFT JOIN files USING (category)
LEFT JOIN counts USING (category)
