-- Every shingle of every document against every shingle of every item.
WITH split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT is_item, id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM split WHERE len(words) > 0)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), held AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT
    doc_id,
    count(containment) > 0 AS contaminated,
    count(item_id)::INTEGER AS n_items,
    coalesce(max(containment), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM documents LEFT JOIN held USING (doc_id)
GROUP BY doc_id
