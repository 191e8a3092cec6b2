WITH files AS (SELECT category, count(DISTINCT file_name) AS files FROM feed_columns GROUP BY ALL),
seen AS (
    SELECT category, column_name, count(DISTINCT file_name) AS files_with,
           min(file_name) AS first_file, list(DISTINCT stored_type) AS stored_types
    FROM feed_columns
    GROUP BY ALL
)
SELECT category, column_name, files_with, files - files_with AS files_without, first_file,
       CASE WHEN len(stored_types) = 1 THEN stored_types[1]
            WHEN list_has_all(['int', 'bigint'], stored_types) THEN 'bigint'
            WHEN list_has_all(['int', 'bigint', 'double'], stored_types) THEN 'double'
       END AS unified_type,
       unified_type IS NULL AS has_conflict
FROM seen JOIN files USING (category)
