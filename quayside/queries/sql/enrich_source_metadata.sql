-- The parts of each kept order's path.
SELECT order_id, _source_file AS source_path,
    CASE WHEN contains(_source_file, '://')
        THEN nullif(split_part(_source_file[instr(_source_file, '://') + 3:], '/', 1), '') END AS source_bucket,
    nullif(string_split(_source_file, '/')[-1], '') AS source_file_name
FROM kept_orders
