WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, greatest(len(words) - 1, 2))])
            AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
intersections AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one
    JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one.doc_id, other_id
    FROM intersections
    JOIN sizes AS one USING (doc_id)
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 90 * (one.n_shingles + other.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes
JOIN reached USING (doc_id)
GROUP BY ALL
