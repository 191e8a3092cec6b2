SELECT row_id,
       CASE WHEN file_month < '2023-07-01' THEN 3 WHEN file_month <= '2024-06-01' THEN 1 ELSE 2 END
           AS load_no,
       filename, hvfhs_license_num, pickup_datetime, dropoff_datetime, base_passenger_fare
FROM served_fhvhv
WHERE file_month BETWEEN '2023-01-01' AND '2025-06-01'
