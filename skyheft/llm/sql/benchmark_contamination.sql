WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
          UNION ALL
          SELECT true, NULL, CAST(item_id AS VARCHAR), text FROM benchmark)
),
item_windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT row_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
    WHERE NOT is_item
),
hits AS (
    SELECT row_id, count(DISTINCT word) AS hit_words, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT row_id, item_id, unnest(range(first_word, first_word + width)) AS word
          FROM document_windows JOIN item_windows USING (width, phrase))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
