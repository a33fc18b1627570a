-- The sound data lines of order files, by position.
SELECT fields[1] AS order_num, fields[2] AS order_id, fields[3] AS user_id, fields[4] AS order_timestamp_str,
    CASE WHEN regexp_full_match(fields[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN try_cast(fields[5] AS DECIMAL(10, 2)) END AS total_amount,
    fields[6] AS date_str, source_file AS _source_file
FROM data_lines
WHERE dataset = 'orders' AND fields IS NOT NULL
