WITH records AS (
    SELECT * EXCLUDE (row_id, file_month), min({'file_month': file_month, 'row_id': row_id}) AS origin,
           count(*) AS copies, max(file_month) AS last_file_month
    FROM fhvhv_trips
    GROUP BY ALL
)
SELECT origin.row_id, origin.file_month, hvfhs_license_num, pickup_datetime, base_passenger_fare,
       copies, last_file_month
FROM records
