WITH RECURSIVE tokenized AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
numbered AS (
    SELECT doc_id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM tokenized
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(
            ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
            lead(word, 3) OVER own, lead(word, 4) OVER own
        ) AS shingle
    FROM numbered
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles AS one
    JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM shared
    JOIN sizes AS one ON one.doc_id = one_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
),
reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT one_id, reached_id FROM reached JOIN links ON other_id = doc_id WHERE reached_id < one_id
)
SELECT
    doc_id,
    coalesce(n_shingles, 0) AS n_shingles,
    min(reached_id) AS component_id,
    doc_id = min(reached_id) AS kept
FROM reached
LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, sizes.n_shingles
