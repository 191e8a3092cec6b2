SELECT * EXCLUDE (file_month)
FROM served_fhvhv
WHERE file_month BETWEEN '2023-01-01' AND '2025-06-01'
