-- A record starts at each line that has an even number of quotes before it.
WITH counted AS (
    SELECT *, coalesce(sum(len(string_split(line_text, '"')) - 1) OVER (
        PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS quotes_before
    FROM placed_lines
    WHERE dataset = 'products'
),
numbered AS (
    SELECT *, count(*) FILTER (quotes_before & 1 = 0) OVER (PARTITION BY source_file ORDER BY line_no) AS record_no
    FROM counted
),
records AS (
    SELECT source_file, string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
    FROM numbered
    WHERE record_no > 1
    GROUP BY source_file, record_no
),
sound AS (
    SELECT source_file, list_transform(
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    ) AS fields
    FROM records
    WHERE trim(record_text, ' ') <> '' AND regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT fields[1] AS product_id, fields[2] AS department_id, fields[3] AS department, fields[4] AS product_name,
    source_file AS _source_file
FROM sound
