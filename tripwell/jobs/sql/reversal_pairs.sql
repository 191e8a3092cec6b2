WITH numbered AS (
    SELECT row_id, vendor_id, pickup_at, dropoff_at, total_amount, abs(total_amount) AS amount,
           row_number() OVER (
               PARTITION BY vendor_id, pickup_at, dropoff_at, total_amount ORDER BY file_month, row_id) AS nth,
           row_number() OVER (
               PARTITION BY vendor_id, pickup_at, dropoff_at ORDER BY file_month DESC, row_id DESC) = 1 AS wins
    FROM all_trips
    WHERE category = 'yellow' AND has_key
)
SELECT r.row_id AS reversal_row_id, c.row_id AS charge_row_id, amount,
       CASE WHEN r.wins THEN 'reversal' WHEN c.wins THEN 'charge' ELSE 'other' END AS merge_keeps
FROM (SELECT * FROM numbered WHERE total_amount < 0 AND isfinite(total_amount)) r
LEFT JOIN (SELECT * FROM numbered WHERE total_amount > 0) c
    USING (vendor_id, pickup_at, dropoff_at, amount, nth)
