WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS word_no,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS phrase
    FROM docs
),
started AS (SELECT row_no, word, word_no, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeated FROM placed),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY word_no ROWS 34 PRECEDING) AS removed
    FROM started
)
SELECT doc_id, count(word_no) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
