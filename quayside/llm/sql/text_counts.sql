WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), windows AS (
    SELECT doc_id, position, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS content
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)
), repeated AS (
    SELECT doc_id, position FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT position + shift) AS n FROM repeated, range(3) AS shifts(shift) GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    coalesce(lines.n, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
