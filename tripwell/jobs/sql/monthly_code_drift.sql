WITH codes AS (
    SELECT category, file_month,
           unnest(['vendorid', 'payment_type', 'store_and_fwd_flag', 'pulocationid']) AS column_name,
           unnest([vendor_id::VARCHAR, payment_type::VARCHAR, store_and_fwd_flag, pickup_zone::VARCHAR])
               AS code
    FROM all_trips
    WHERE is_metered
),
shares AS (
    SELECT category, file_month, column_name, coalesce('=' || code, 'null') AS label,
           count(*) / sum(count(*)) OVER (PARTITION BY category, file_month, column_name) AS share
    FROM codes
    GROUP BY category, file_month, column_name, code
),
files AS (
    SELECT *, lag(file_month) OVER (PARTITION BY category ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT category, file_month FROM shares)
    QUALIFY previous_month IS NOT NULL
)
SELECT category, file_month, column_name, previous_month,
       sum(abs(coalesce(n.share, 0) - coalesce(o.share, 0))) / 2 AS mix_shift,
       count(*) - count(o.share) AS new_values, count(*) - count(n.share) AS lost_values
FROM (SELECT * FROM files JOIN shares USING (category, file_month)) n
FULL JOIN (SELECT f.*, column_name, label, share
           FROM files f JOIN shares s ON s.category = f.category AND s.file_month = f.previous_month) o
    USING (category, file_month, previous_month, column_name, label)
GROUP BY ALL
