WITH merged AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, total_amount,
           bool_or(edition = 1) OVER same_key AS was_stored, edition = 2 AS is_reissued
    FROM yellow_editions
    WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    WINDOW same_key AS (PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime)
    QUALIFY row_number() OVER (same_key ORDER BY edition DESC, file_month DESC, row_id DESC) = 1
)
SELECT pickup_month, count(*) FILTER (was_stored) AS rows_before,
       count(*) FILTER (was_stored AND is_reissued) AS rows_updated,
       count(*) FILTER (NOT was_stored) AS rows_inserted, count(*) AS rows_after,
       bool_or(is_reissued) AS touched,
       coalesce(sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS revenue
FROM merged
GROUP BY ALL
