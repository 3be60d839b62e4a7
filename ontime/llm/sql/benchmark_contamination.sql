WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, hash(text) AS variant, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), phrases AS (
    SELECT DISTINCT side, id, variant, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
        FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS phrase
    FROM split WHERE len(words) > 0
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, variant) AS size FROM phrases WHERE side = 'item'
), pairs AS (
    SELECT phrases.id AS doc_id, items.id AS item_id, count(*) / items.size AS containment
    FROM phrases JOIN items USING (phrase) WHERE phrases.side = 'document'
    GROUP BY phrases.id, items.id, items.variant, items.size HAVING 5 * count(*) >= 4 * items.size
    UNION ALL
    SELECT doc.id, item.id, 1
    FROM (FROM split WHERE side = 'document') AS doc
    JOIN (FROM split WHERE side = 'item' AND len(words) BETWEEN 1 AND 4) AS item
      ON contains(' ' || array_to_string(doc.words, ' ') || ' ', ' ' || array_to_string(item.words, ' ') || ' ')
), found AS (
    SELECT doc_id, count(DISTINCT [item_id]) AS n_items, max(containment) AS containment FROM pairs GROUP BY doc_id
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items,
       coalesce(containment, 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
