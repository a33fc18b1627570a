-- The first type that fits all values under each header field.
SELECT source_file, column_no, column_name, inferred_type, value_count FROM inferred_columns
