-- The words of every document that lie in a window of a benchmark item, by comparing all windows.
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
),
worded AS (
    SELECT
        doc_id,
        item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
places AS (
    SELECT
        *,
        list(word) OVER (PARTITION BY doc_id, item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM (
        SELECT doc_id, item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM worded
    )
),
windows AS (SELECT item, onward AS words FROM places WHERE item IS NOT NULL AND len(onward) = least(n_words, 10)),
hit_words AS (
    SELECT doc_id, windows.item, unnest(range(place, place + width)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(words)) FROM windows)) AS width FROM places WHERE item IS NULL)
    JOIN windows ON onward[:width] = windows.words AND width = len(windows.words)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded
LEFT JOIN hits USING (doc_id)
WHERE item IS NULL
