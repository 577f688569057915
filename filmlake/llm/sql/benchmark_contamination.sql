WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, size, unnest(
        [array_to_string(words[start:start + size - 1], ' ') FOR start IN generate_series(1, len(words) - size + 1)]
    ) AS passage
    FROM (SELECT *, least(len(words), 13) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS start, unnest(
        [array_to_string(words[place:place + size - 1], ' ') FOR place IN generate_series(1, len(words) - size + 1)]
    ) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM document_windows JOIN item_windows USING (size, passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
