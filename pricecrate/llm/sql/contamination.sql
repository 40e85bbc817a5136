WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), places AS (
    SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS phrase
    FROM places
), hits AS (
    SELECT document.doc_id, item.item_id, unnest(range(document.place, document.place + len(item.phrase))) AS place
    FROM (SELECT * FROM ahead WHERE doc_id IS NOT NULL) AS document
    JOIN (SELECT * FROM ahead WHERE item_id IS NOT NULL AND len(phrase) = least(n_words, 13)) AS item USING (word)
    WHERE document.phrase[:len(item.phrase)] = item.phrase
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(found.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
