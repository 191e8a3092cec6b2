WITH charged AS (
    SELECT *, [TRY_CAST(coalesce(charge, 0)::VARCHAR AS DECIMAL(18, 2)) FOR charge IN [
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee, cbd_congestion_fee]] AS charges
    FROM yellow_trips
),
gaps AS (
    SELECT file_month, vendorid AS vendor_id,
           if(list_count(charges) = 9,
              TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)) - list_sum(charges), NULL) AS gap
    FROM charged
)
SELECT file_month, vendor_id, count(*) AS row_count, count(*) - count(gap) AS unchecked_rows,
       count(*) FILTER (gap > 0) AS over_rows, count(*) FILTER (gap < 0) AS under_rows,
       coalesce(sum(gap), 0)::DECIMAL(28, 2) AS net_gap
FROM gaps
GROUP BY ALL
