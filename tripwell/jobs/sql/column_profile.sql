WITH cells AS (
    SELECT file_month, column_name, cell, if(isfinite(cell), cell, NULL) AS finite
    FROM yellow_trips UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        passenger_count, trip_distance, ratecodeid, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
        cbd_congestion_fee))
)
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) - count(finite) AS non_finite_count, count(*) FILTER (finite = 0) AS zero_count,
       count(*) FILTER (finite < 0) AS negative_count, count(DISTINCT finite) AS distinct_count,
       min(finite) AS min_value, max(finite) AS max_value
FROM cells
GROUP BY ALL
