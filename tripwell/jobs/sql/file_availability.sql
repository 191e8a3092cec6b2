WITH manifest AS (
    SELECT category, month::DATE AS file_month,
           category || strftime(month, '_tripdata_%Y-%m.parquet') AS file_name
    FROM (SELECT category,
                 unnest(generate_series(DATE '2022-12-01', DATE '2025-09-01', INTERVAL 1 MONTH)) AS month
          FROM categories)
)
SELECT category, file_month, file_name, url, http_status,
       CASE WHEN http_status IS NULL THEN 'unlisted'
            WHEN http_status BETWEEN 200 AND 299 THEN 'available'
            ELSE 'skipped'
       END AS outcome,
       count(row_id) AS row_count
FROM manifest
LEFT JOIN feed_files USING (file_name)
LEFT JOIN all_trips USING (category, file_month)
GROUP BY ALL
