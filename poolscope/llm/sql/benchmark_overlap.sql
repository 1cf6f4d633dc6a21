WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest(list_transform(range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' '))) AS run
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE doc_id IS NOT NULL
), doc_tails AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS tail
    FROM doc_words
), doc_windows AS (
    SELECT doc_id, place, width, array_to_string(tail[1:width], ' ') AS run
    FROM doc_tails JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(tail)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM doc_windows JOIN item_windows USING (width, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
