-- Every delivered file, with the rejected and the winning rows of those that were announced.
WITH winners AS (
    SELECT dataset, key, arg_min(source_file, precedence) AS source_file
    FROM ranked_rows SEMI JOIN triggering_objects USING (source_file)
    GROUP BY dataset, key
),
landed AS (SELECT *, source_file IN (SELECT source_file FROM triggering_objects) AS announced FROM delivered_files)
SELECT dataset, source_file,
    if(announced, regexp_replace(source_file, '/raw/', '/archive/'), source_file) AS final_path,
    if(announced, landed.rows_rejected, 0) AS rows_rejected, count(key) AS rows_stored,
    (SELECT min(dataset) FROM landed WHERE announced AND dataset = 'order_items') AS failed_dataset
FROM landed LEFT JOIN winners USING (dataset, source_file)
GROUP BY dataset, source_file, announced, landed.rows_rejected
