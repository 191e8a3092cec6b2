WITH
-- Every served file of the feed.
served AS (
    SELECT split_part(file_name, '_', 1) AS category,
           TRY_CAST(file_name[-15:-9] || '-01' AS DATE) AS file_month,
           file_name, url AS filename
    FROM feed_files
    WHERE http_status BETWEEN 200 AND 299
      AND regexp_full_match(file_name, '(yellow|green|fhv|fhvhv)_tripdata_\d{4}-\d\d\.parquet')
),
categories AS (SELECT unnest(['yellow', 'green', 'fhv', 'fhvhv']) AS category),
-- The rows of all categories under common names.
common_columns AS NOT MATERIALIZED (
    SELECT 'yellow' AS category,
           * RENAME (tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
                     trip_distance AS miles, fare_amount AS fare, tip_amount AS tip)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS category,
           * RENAME (lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at,
                     trip_distance AS miles, fare_amount AS fare, tip_amount AS tip)
    FROM green_trips
    UNION ALL BY NAME
    SELECT 'fhv' AS category, * RENAME (pickup_datetime AS pickup_at, dropoff_datetime AS dropoff_at)
    FROM fhv_trips
    UNION ALL BY NAME
    SELECT 'fhvhv' AS category,
           * RENAME (pickup_datetime AS pickup_at, dropoff_datetime AS dropoff_at,
                     trip_miles AS miles, base_passenger_fare AS fare, tips AS tip)
    FROM fhvhv_trips
),
all_trips AS NOT MATERIALIZED (
    SELECT * RENAME (vendorid AS vendor_id, pulocationid AS pickup_zone, dolocationid AS dropoff_zone),
           date_trunc('month', pickup_at)::DATE AS pickup_month,
           category IN ('yellow', 'green') AS is_metered,
           vendorid IS NOT NULL AND pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AS has_key,
           coalesce(TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)), 0) AS total_money
    FROM common_columns
),
served_trips AS NOT MATERIALIZED (SELECT * FROM all_trips JOIN served USING (category, file_month)),
-- The raw tables under the column names that they have once loaded.
yellow_editions AS NOT MATERIALIZED (
    SELECT * RENAME (vendorid AS vendor_id, ratecodeid AS ratecode_id,
                     pulocationid AS pu_location_id, dolocationid AS do_location_id)
    FROM (SELECT 1 AS edition, * FROM yellow_trips UNION ALL SELECT 2, * FROM yellow_reissues)
),
served_yellow AS NOT MATERIALIZED (
    SELECT row_id, filename, t.* EXCLUDE (edition, row_id)
    FROM yellow_editions t JOIN served USING (file_month)
    WHERE category = 'yellow' AND edition = 1
),
served_green AS NOT MATERIALIZED (
    SELECT row_id, filename,
           t.* EXCLUDE (row_id)
               RENAME (vendorid AS vendor_id, ratecodeid AS ratecode_id,
                       pulocationid AS pu_location_id, dolocationid AS do_location_id)
    FROM green_trips t JOIN served USING (file_month)
    WHERE category = 'green'
),
served_fhv AS NOT MATERIALIZED (
    SELECT row_id, filename,
           t.* EXCLUDE (row_id)
               RENAME (dropoff_datetime AS drop_off_datetime,
                       pulocationid AS p_ulocation_id, dolocationid AS d_olocation_id)
    FROM fhv_trips t JOIN served USING (file_month)
    WHERE category = 'fhv'
),
served_fhvhv AS NOT MATERIALIZED (
    SELECT row_id, filename,
           t.* EXCLUDE (row_id) RENAME (pulocationid AS pu_location_id, dolocationid AS do_location_id)
    FROM fhvhv_trips t JOIN served USING (file_month)
    WHERE category = 'fhvhv'
),
-- The columns of the feed's own files.
feed_columns AS (
    SELECT *, split_part(file_name, '_', 1) AS category, lower(spelled_name) AS column_name
    FROM file_columns
    WHERE regexp_full_match(
        file_name, '(yellow|green|fhv|fhvhv)_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')
),
-- Requests with their defaults, and the months that those with a sound scope step through.
requests AS (
    SELECT request_id, start_at,
           coalesce(end_at, date_trunc('month', requested_at)) AS period_end,
           if(len(categories) > 0, categories, ['yellow', 'green', 'fhv', 'fhvhv']) AS wanted,
           len(wanted) = len([c FOR c IN wanted IF c IN ('yellow', 'green', 'fhv', 'fhvhv')]) AS all_known,
           coalesce(write_mode, 'merge') AS write_mode,
           coalesce(max_items, 0) AS max_items,
           coalesce(chunk_size, 100000) AS chunk_size
    FROM load_requests
),
request_steps AS (
    SELECT r.*, category, start_at + to_months(k::INTEGER) AS step
    FROM requests r,
         unnest(list_distinct(wanted)) AS c(category),
         generate_series(0, date_diff('month', start_at, period_end)) AS s(k)
    WHERE all_known AND step <= period_end
)
