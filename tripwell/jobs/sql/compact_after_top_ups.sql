-- Each year's merge adds a folder to the months that it has rows in. A month's folders that lose
-- rows to it become one new folder, and the others stay as they are.
WITH RECURSIVE incoming AS (
    SELECT *, year(file_month) AS load_year FROM served_trips
    WHERE category = 'green' AND has_key
    QUALIFY row_number() OVER (
        PARTITION BY load_year, vendor_id, pickup_at, dropoff_at
        ORDER BY file_month DESC, row_id DESC) = 1
), lives AS (
    SELECT pickup_month, load_year, total_money,
           lead(load_year) OVER (PARTITION BY vendor_id, pickup_at, dropoff_at ORDER BY load_year)
               AS replaced_in
    FROM incoming
), placed AS (
    SELECT *, min(load_year) OVER () AS after_year, max(load_year) OVER () AS last_year,
           load_year AS folder
    FROM lives
    UNION ALL
    SELECT pickup_month, load_year, total_money, replaced_in, after_year + 1, last_year,
           if(bool_or(replaced_in = after_year + 1) OVER (PARTITION BY pickup_month, folder),
              -after_year, folder)
    FROM placed
    WHERE after_year < last_year
)
SELECT pickup_month, count(DISTINCT folder)::INTEGER AS folders_before,
       1 AS folders_after, count(*) AS trips, sum(total_money)::DECIMAL(28, 2) AS revenue
FROM placed
WHERE after_year = last_year AND replaced_in IS NULL
GROUP BY pickup_month
