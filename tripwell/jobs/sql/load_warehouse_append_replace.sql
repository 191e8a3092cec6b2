SELECT load_no, t.* EXCLUDE (file_month)
FROM served_fhv t
JOIN (VALUES (1, DATE '2023-01-01', DATE '2023-12-01'), (2, DATE '2023-04-01', DATE '2024-12-01'),
             (3, DATE '2024-11-01', DATE '2025-06-01'))
    loads(load_no, first_month, last_month) ON file_month BETWEEN first_month AND last_month
WHERE load_no > 1 OR NOT EXISTS (
    SELECT 1 FROM served s WHERE s.category = 'fhv' AND s.file_month BETWEEN '2023-04-01' AND '2024-12-01')
