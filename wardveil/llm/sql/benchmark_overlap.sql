WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
items AS (SELECT id AS item_id, words, least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT DISTINCT item_id,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
),
stretches AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
    WHERE NOT is_item
),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS found
    FROM (SELECT row_no, item_id, unnest(range(first_word, first_word + size)) AS word_no
          FROM stretches JOIN windows USING (phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
