SELECT row_id, (year(file_month) - 2022)::INTEGER AS load_no, filename, hvfhs_license_num,
       pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, base_passenger_fare
FROM served_fhvhv
WHERE file_month BETWEEN '2023-01-01' AND '2025-06-01'
