WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS both_tables(is_item, id, text)
), patterns AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[p:p + 9], ' ') FOR p IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[p:p + size - 1], ' ') FOR p IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM patterns) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM windows JOIN patterns USING (size, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
