WITH months AS (
    SELECT pickup_month, borough, category, count(*) AS trips
    FROM all_trips LEFT JOIN zones ON location_id = pickup_zone
    WHERE pickup_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.trips / sum(m.trips) OVER (PARTITION BY m.pickup_month, m.borough) AS market_share,
       coalesce(b.trips, 0) AS trips_year_before, m.trips / b.trips AS year_ratio
FROM months m
LEFT JOIN months b ON b.category = m.category AND b.borough IS NOT DISTINCT FROM m.borough
                  AND b.pickup_month + INTERVAL 12 MONTH = m.pickup_month
