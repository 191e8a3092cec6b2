WITH declared AS (
    SELECT category, unnest(
        ['VendorID', 'RatecodeID', 'extra', 'tolls_amount', 'trip_distance', 'PULocationID',
         'DOLocationID', 'passenger_count', 'total_amount', 'fare_amount', 'improvement_surcharge',
         'cbd_congestion_fee', 'congestion_surcharge', 'mta_tax', 'store_and_fwd_flag',
         'payment_type', 'tip_amount']
        || CASE category
               WHEN 'yellow' THEN ['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'Airport_fee']
               WHEN 'green' THEN ['lpep_pickup_datetime', 'lpep_dropoff_datetime', 'trip_type', 'ehale_fee']
               ELSE []
           END) AS field_name
    FROM categories
),
-- One row of nulls per table makes its columns show up even if it has no rows.
cells AS (
    SELECT 'yellow' AS category, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM yellow_trips UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'green', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM green_trips UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'fhv', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fhv_trips UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'fhvhv', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fhvhv_trips UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id))))
),
numbers AS (
    SELECT *, TRY_CAST(
        if(name = 'store_and_fwd_flag', regexp_extract(cell, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1), cell)
        AS DOUBLE) AS number
    FROM cells
),
counts AS (
    SELECT category, name, count(cell) AS present,
           count(cell) FILTER (name LIKE '%datetime' OR (number > 0 AND NOT isnan(number)
               AND (name NOT IN ('ratecodeid', 'dolocationid', 'payment_type', 'trip_type')
                    OR (isfinite(number) AND number = floor(number))))) AS accepted
    FROM numbers
    GROUP BY ALL
)
SELECT d.category, field_name, name IS NOT NULL AS has_column,
       (SELECT count(*) FROM all_trips t WHERE t.category = d.category) - coalesce(present, 0) AS null_rows,
       coalesce(accepted, 0) AS valid_rows, coalesce(present - accepted, 0) AS invalid_rows
FROM declared d LEFT JOIN counts c ON c.category = d.category AND name = lower(field_name)
