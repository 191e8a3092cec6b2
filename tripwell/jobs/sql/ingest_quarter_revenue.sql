WITH merged AS (
    SELECT * FROM served_trips
    WHERE has_key AND file_month BETWEEN '2023-01-01' AND '2023-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY category, vendor_id, pickup_at, dropoff_at ORDER BY file_month DESC, row_id DESC) = 1
)
SELECT category, file_month, count(*) AS trips, sum(total_money)::DECIMAL(28, 2) AS revenue
FROM merged
GROUP BY ALL
