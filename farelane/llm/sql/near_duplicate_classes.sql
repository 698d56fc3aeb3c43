-- All pairs of documents that share a shingle, then everything that links lead to.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS start FROM split WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS overlap
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * overlap >= 90 * (one.size + other.size - overlap)
), degrees AS (
    SELECT doc_id, count(*) AS degree FROM links WHERE doc_id <> other_id GROUP BY doc_id
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached_id) AS component_id, coalesce(degree, 0) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) LEFT JOIN degrees USING (doc_id)
GROUP BY ALL
