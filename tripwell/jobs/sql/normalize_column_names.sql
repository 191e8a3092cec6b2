WITH named AS (
    SELECT file_name, column_no, spelled_name,
           trim(spelled_name, ' ')
               .regexp_replace('[^A-Za-z0-9]', '_', 'g')
               .regexp_replace('([a-z0-9])([A-Z])', '\1_\2', 'g')
               .regexp_replace('([A-Z])([A-Z][a-z])', '\1_\2', 'g')
               .lower()
               .regexp_replace('_+', '_', 'g')
               .regexp_replace('^([0-9])', '_\1') AS normal_name
    FROM file_columns
)
SELECT *, count(*) OVER (PARTITION BY file_name, normal_name) > 1 AS collides
FROM named
