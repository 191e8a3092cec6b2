SELECT hvfhs_license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
       count(*) FILTER (trim(shared_request_flag, ' ') IN ('Y', 'y')) AS shared_trips,
       avg(date_diff('microsecond', request_datetime, pickup_datetime) / 1e6)
           FILTER (pickup_datetime >= request_datetime) AS mean_wait_seconds,
       coalesce(sum(TRY_CAST(base_passenger_fare::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS fares,
       coalesce(sum(TRY_CAST(driver_pay::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS pay,
       pay::DOUBLE / nullif(fares, 0)::DOUBLE AS pay_share
FROM fhvhv_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY hvfhs_license_num, pickup_month
