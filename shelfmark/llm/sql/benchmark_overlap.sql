WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), words AS (
    SELECT side, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), equal_words AS (
    SELECT d.id AS doc_id, i.id AS item_id, least(i.n_words, 10) AS needed, d.place, d.place - i.place AS shift,
           d.place - row_number() OVER (PARTITION BY d.id, i.id, d.place - i.place ORDER BY d.place) AS run
    FROM words d JOIN words i ON d.word = i.word AND d.side = 'document' AND i.side = 'item'
), hits AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, item_id, shift, run) AS run_length
    FROM equal_words
    QUALIFY run_length >= needed
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items, max(run_length) AS longest,
           array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
       coalesce(longest, 0) AS longest_match
FROM split LEFT JOIN totals ON id = doc_id
WHERE side = 'document'
