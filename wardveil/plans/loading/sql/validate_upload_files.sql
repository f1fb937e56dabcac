WITH line AS (
    SELECT *, len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ',')) AS fields,
           CASE file_kind WHEN 'patient' THEN 8 WHEN 'range' THEN 8 WHEN 'encounter' THEN 4
                          WHEN 'staff' THEN 4 WHEN 'link' THEN 3 WHEN 'concept' THEN 2
           END AS expected,
           CASE WHEN line_no <= 1 THEN NULL
                WHEN trim(line_text, ' ') = '' THEN 'blank'
                WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
                    THEN 'broken'
                WHEN fields < expected THEN 'short'
                WHEN fields > expected THEN 'wide'
                ELSE 'good' END AS shape
    FROM upload_line
)
SELECT file_name, file_kind, count(shape) AS data_lines,
       count(*) FILTER (shape = 'blank') AS blank_lines,
       count(*) FILTER (shape = 'broken') AS broken_lines,
       count(*) FILTER (shape = 'short') AS short_lines,
       count(*) FILTER (shape = 'wide') AS wide_lines,
       count(*) FILTER (shape = 'good') AS good_lines,
       count(shape) - count(DISTINCT line_text) FILTER (line_no > 1) AS repeated_lines
FROM line
GROUP BY file_name, file_kind
