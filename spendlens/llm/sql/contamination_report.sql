WITH document_words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 13) AS length,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS passage
    FROM item_words
    WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, length,
           unnest(generate_series(1, len(words) - length + 1)) AS start,
           unnest([array_to_string(words[i:i + length - 1], ' ')
                   FOR i IN generate_series(1, len(words) - length + 1)]) AS passage
    FROM document_words, (SELECT DISTINCT length FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + length)) AS position
        FROM stretches JOIN windows USING (passage, length)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
