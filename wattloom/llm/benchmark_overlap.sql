-- Every window of every item, compared with the words at every position of every document.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
positions AS (
    SELECT is_item, id, size, position, list(word) OVER (
        PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT is_item, id, len(words) AS size, unnest(words) AS word,
               generate_subscripts(words, 1) AS position
        FROM texts
    )
),
windows AS (
    SELECT id AS item_id, ahead AS phrase FROM positions
    WHERE is_item AND len(ahead) = least(size, 10)
),
phrases AS (
    SELECT id, position, ahead[:width] AS phrase
    FROM positions, (SELECT DISTINCT len(phrase) AS width FROM windows)
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(position, position + len(phrase))) AS hit
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
