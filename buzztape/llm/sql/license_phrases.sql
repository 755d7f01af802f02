-- Where the three basic licence phrases stand in every document, by looking at each word.
WITH worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
phrases AS (
    SELECT
        doc_id,
        place,
        CASE
            WHEN [word, lead(word) OVER next] = ['cc', 'by'] THEN 'cc-by'
            WHEN [word, lead(word) OVER next, lead(word, 2) OVER next] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN [word, lead(word) OVER next, lead(word, 2) OVER next] = ['all', 'rights', 'reserved'] THEN 'reserved'
        END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW next AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded
LEFT JOIN phrases USING (doc_id)
GROUP BY doc_id, n_words
