SELECT pickup_at::DATE AS pickup_date, pickup_zone, borough, count(*) AS trips,
       sum(total_money)::DECIMAL(28, 2) AS revenue
FROM all_trips LEFT JOIN zones ON location_id = pickup_zone
WHERE category = 'yellow' AND pickup_at IS NOT NULL
GROUP BY ALL
