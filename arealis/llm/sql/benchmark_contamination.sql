WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), hits AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.place, doc.place + len(item.run))) AS place
    FROM ahead item JOIN ahead doc ON doc.word = item.word AND doc.run[1:len(item.run)] = item.run
    WHERE item.is_item AND NOT doc.is_item AND len(item.run) = least(item.n_words, 10)
), found AS (
    SELECT id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE NOT is_item
