SELECT category, file_month, pickup_month, count(*) AS trips,
       date_diff('month', pickup_month, file_month)::INTEGER AS months_late,
       count(*) / sum(count(*)) OVER (PARTITION BY category, file_month) AS file_share
FROM all_trips
GROUP BY category, file_month, pickup_month
QUALIFY pickup_month IS DISTINCT FROM file_month
