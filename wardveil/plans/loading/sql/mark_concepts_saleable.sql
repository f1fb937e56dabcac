WITH line AS (
    SELECT file_name, line_no, lower(trim(split_part(line_text, ',', 1), ' "')) AS concept_uuid
    FROM upload_line
    WHERE file_kind = 'concept' AND line_no > 1
),
attribute AS (
    SELECT DISTINCT ON (lower(uuid)) lower(uuid) AS concept_uuid, row_id, entry_value
    FROM master_data
    WHERE entity = 'concept_attribute' AND entry_name = 'saleable'
    ORDER BY lower(uuid), row_id
),
judged AS (
    SELECT *,
           CASE WHEN concept_uuid = '' THEN 'blank_key'
                WHEN NOT EXISTS (FROM master_data WHERE entity = 'concept'
                                 AND lower(uuid) = line.concept_uuid) THEN 'unknown_key'
                WHEN row_id IS NOT NULL THEN 'exists'
                WHEN row_number() OVER (PARTITION BY concept_uuid ORDER BY file_name, line_no) > 1
                    THEN 'repeated'
                ELSE 'added' END AS status
    FROM line
    LEFT JOIN attribute USING (concept_uuid)
)
SELECT file_name, line_no, concept_uuid, status,
       CASE WHEN status = 'exists' THEN entry_value
            WHEN status IN ('added', 'repeated') THEN 'true' END AS saleable
FROM judged
