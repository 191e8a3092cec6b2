WITH fates AS (
    SELECT category, file_month, total_money,
           CASE WHEN filename IS NULL THEN 'skipped'
                WHEN NOT has_key THEN 'rejected'
                WHEN row_number() OVER (
                    PARTITION BY category, filename IS NULL, vendor_id, pickup_at, dropoff_at
                    ORDER BY file_month DESC, row_id DESC) > 1 THEN 'superseded'
                ELSE 'kept'
           END AS fate
    FROM all_trips LEFT JOIN served USING (category, file_month)
    WHERE is_metered
)
SELECT category, file_month, count(*) AS source_rows,
       count(*) FILTER (fate = 'skipped') AS skipped_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       sum(total_money)::DECIMAL(28, 2) AS source_amount,
       sum(if(fate = 'kept', total_money, 0))::DECIMAL(28, 2) AS kept_amount
FROM fates
GROUP BY ALL
