WITH hours AS (
    SELECT category, borough, isodow(pickup_at)::INTEGER AS iso_weekday,
           hour(pickup_at)::INTEGER AS pickup_hour, count(*) AS trips
    FROM all_trips LEFT JOIN zones ON location_id = pickup_zone
    WHERE pickup_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY category, borough) AS week_share FROM hours
