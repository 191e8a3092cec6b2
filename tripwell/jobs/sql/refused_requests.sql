SELECT request_id,
       CASE WHEN NOT all_known THEN 'unknown category'
            WHEN start_at IS NULL THEN 'no start'
            WHEN start_at > period_end THEN 'start after end'
            WHEN write_mode NOT IN ('append', 'replace', 'merge') THEN 'unknown write mode'
            WHEN max_items < 0 THEN 'negative max_items'
            WHEN chunk_size <= 0 THEN 'chunk_size not positive'
       END AS reason
FROM requests
WHERE reason IS NOT NULL
