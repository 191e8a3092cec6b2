SELECT request_id, category || strftime(step, ':%Y-%m') AS resource_key, category,
       category || strftime(step, '_tripdata_%Y-%m.parquet') AS file_name, step = period_end AS at_end
FROM request_steps
