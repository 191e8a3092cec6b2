WITH as_numbers AS (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id, file_month))::DOUBLE
    FROM (
        SELECT * REPLACE (
            if(tpep_pickup_datetime IS NULL, NULL, 1) AS tpep_pickup_datetime,
            if(tpep_dropoff_datetime IS NULL, NULL, 1) AS tpep_dropoff_datetime,
            TRY_CAST(regexp_extract(store_and_fwd_flag, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
                AS store_and_fwd_flag)
        FROM yellow_trips)
),
checks AS (
    SELECT row_id, field,
           (number > 0 AND NOT isnan(number)
            AND (field NOT IN ('ratecodeid', 'dolocationid', 'payment_type')
                 OR (isfinite(number) AND number = floor(number)))) IS NOT TRUE AS fails
    FROM as_numbers UNPIVOT INCLUDE NULLS (number FOR field IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT row_id, coalesce(string_agg(field, ',' ORDER BY field) FILTER (fails), '') AS violations,
       (count(*) FILTER (fails))::INTEGER AS violation_count, NOT bool_or(fails) AS is_valid
FROM checks
GROUP BY row_id
