WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM documents),
lines AS (
    SELECT row_no, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM docs
),
contents AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS cut
    FROM contents
)
SELECT doc_id, count(line_no) AS n_lines, count(*) FILTER (cut) AS n_removed,
       CASE WHEN count(line_no) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT cut), '') END AS text
FROM docs LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
