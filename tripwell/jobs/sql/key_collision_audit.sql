WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY category, vendor_id, pickup_at, dropoff_at ORDER BY file_month DESC, row_id DESC) AS place
    FROM all_trips
    WHERE has_key
),
contents AS (
    SELECT category, vendor_id, pickup_at, dropoff_at, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (row_id, file_month) FROM all_trips WHERE has_key)
    GROUP BY ALL
)
SELECT category, vendor_id, pickup_at, dropoff_at, count(*) AS row_count,
       count(DISTINCT file_month) AS file_count, versions, arg_min(row_id, place) AS winner_row_id,
       (sum(total_money) FILTER (place > 1))::DECIMAL(28, 2) AS dropped_amount
FROM ranked JOIN contents USING (category, vendor_id, pickup_at, dropoff_at)
GROUP BY ALL
HAVING count(*) > 1
