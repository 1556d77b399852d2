WITH parts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [it FOR it IN string_split(whole, chr(10)) IF regexp_matches(it, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
),
triples AS (
    SELECT
        doc_id,
        place,
        word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS triple
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place
    FROM triples
    QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts
LEFT JOIN covered USING (doc_id)
