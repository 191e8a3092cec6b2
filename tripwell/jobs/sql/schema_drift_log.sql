WITH firsts AS (
    SELECT * FROM feed_columns
    QUALIFY row_number() OVER (PARTITION BY file_name, column_name ORDER BY column_no) = 1
),
files AS (
    SELECT file_name, lag(file_name) OVER (PARTITION BY category ORDER BY file_name) AS previous_file
    FROM (SELECT DISTINCT category, file_name FROM feed_columns)
    QUALIFY previous_file IS NOT NULL
),
pairs AS (
    SELECT *
    FROM (SELECT f.file_name, column_name, spelled_name AS old_name, stored_type AS old_type
          FROM files f JOIN firsts c ON c.file_name = f.previous_file)
    FULL JOIN (SELECT file_name, column_name, spelled_name AS new_name, stored_type AS new_type
               FROM files JOIN firsts USING (file_name)) USING (file_name, column_name)
)
SELECT file_name, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END
           AS change_kind,
       old_type AS old_value, new_type AS new_value
FROM pairs WHERE old_type IS DISTINCT FROM new_type
UNION ALL
SELECT file_name, column_name, 'respelled', old_name, new_name FROM pairs WHERE old_name <> new_name
