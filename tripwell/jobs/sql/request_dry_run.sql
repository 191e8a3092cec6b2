WITH sizes AS (
    SELECT category, file_month, count(row_id) AS size
    FROM served LEFT JOIN all_trips USING (category, file_month)
    GROUP BY ALL
)
SELECT request_id, category,
       if(write_mode = 'merge' AND category LIKE 'fhv%', 'append', write_mode) AS write_mode,
       count(size) AS files_loaded, count(*) - count(size) AS files_skipped,
       sum(least(coalesce(size, 0), nullif(max_items::HUGEINT * chunk_size, 0)))::BIGINT AS rows_read
FROM (SELECT *, date_trunc('month', step)::DATE AS file_month FROM request_steps)
LEFT JOIN sizes USING (category, file_month)
WHERE write_mode IN ('append', 'replace', 'merge') AND max_items >= 0 AND chunk_size > 0
GROUP BY ALL
