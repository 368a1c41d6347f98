WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (
        SELECT *, least(len(words), 13) AS width, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place
        FROM worded WHERE doc_id IS NULL AND len(words) > 0)),
phrases AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS place, unnest(list_transform(
        generate_series(1, len(words) - width + 1), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
        FROM phrases JOIN windows USING (width, phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
