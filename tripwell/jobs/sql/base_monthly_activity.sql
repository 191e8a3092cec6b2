WITH cleaned AS (
    SELECT *,
           nullif(translate(trim(dispatching_base_num, ' '),
               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS base_number,
           nullif(translate(trim(affiliated_base_number, ' '),
               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS own_base
    FROM all_trips
    WHERE category = 'fhv' AND pickup_at IS NOT NULL
)
SELECT base_number, pickup_month, count(*) AS trips, count(DISTINCT pickup_at::DATE) AS active_days,
       count(*) FILTER (pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL) AS located_trips,
       count(*) FILTER (own_base <> base_number) AS other_base_trips,
       count(DISTINCT own_base) FILTER (own_base <> base_number) AS other_bases
FROM cleaned
GROUP BY ALL
