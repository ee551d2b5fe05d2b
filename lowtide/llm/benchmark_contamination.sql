-- For each document, the benchmark items of whose five-word shingles it has 80 percent or more.
-- A shorter item is one shingle. In scripts that are written without spaces, each character is a word.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION
    SELECT 'item', item_id, text FROM benchmark
), spaced AS (
    SELECT kind, id, regexp_replace(
        text,
        '([\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{1AAF}\x{1B00}-\x{1B7F}\x{A980}-\x{A9FF}\x{3005}-\x{3007}'
        || '\x{3021}-\x{312F}\x{31F0}-\x{31FF}\x{3400}-\x{A4CF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}])'
        || '|[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]',
        ' \1 ',
        'g'
    ) AS text
    FROM texts
), worded AS (
    SELECT kind, id, regexp_extract_all(lower(text), '(?:[a-z0-9]|[^\x00-\x7F])+') AS words FROM spaced
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE kind = 'item' AND len(words) > 0
), sets AS (
    SELECT
        kind,
        id,
        list_distinct(
            [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
        ) AS shingles
    FROM worded, widths
    WHERE kind = 'document' OR width = least(len(words), 5)
), entries AS (
    SELECT kind, id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), found AS (
    SELECT document.id AS doc_id, item.id AS item_id, count(*) / item.size AS share
    FROM entries document JOIN entries item USING (shingle)
    WHERE document.kind = 'document' AND item.kind = 'item'
    GROUP BY document.id, item.id, item.size
    HAVING share >= 0.8
)
SELECT
    doc_id,
    count(share) > 0 AS contaminated,
    count(share) AS n_items,
    coalesce(max(share), 0) AS containment,
    first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
