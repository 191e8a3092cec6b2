WITH counts AS (SELECT category, pickup_at::DATE AS day, count(*) AS n FROM served_trips GROUP BY ALL),
calendar AS (
    SELECT category,
           unnest(generate_series(DATE '2023-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS pickup_date
    FROM categories
)
SELECT c.category, pickup_date, coalesce(sum(n) FILTER (day = pickup_date), 0)::BIGINT AS trips,
       coalesce(sum(n) FILTER (pickup_date - day IN (7, 14, 21, 28)), 0) / 4 AS usual_trips,
       trips < usual_trips / 2 AS is_gap
FROM calendar c
LEFT JOIN counts ON counts.category = c.category AND day BETWEEN pickup_date - 28 AND pickup_date
GROUP BY c.category, pickup_date
