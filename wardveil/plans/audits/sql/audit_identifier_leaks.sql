WITH text AS (
    SELECT 'note' AS kind, encounter_id AS record_id, unnest(obs).value_text AS body FROM encounter
    UNION ALL
    SELECT DISTINCT 'event', event_id,
           if(db_name = 'erp' AND category = 'sale_order',
              regexp_replace(payload, '("customerId"\s*:\s*)"([^"\\]|\\.)*"', '\1""', 'gs'),
              payload)
    FROM event_records
),
token AS (
    SELECT kind, record_id, lower(unnest(regexp_extract_all(body, '[A-Za-z0-9]+'))) AS word
    FROM text
)
SELECT kind, record_id, count(*) AS hits, count(DISTINCT word) AS identifiers
FROM token
WHERE word IN (SELECT lower(trim(identifier, ' ')) FROM patient_identifier)
GROUP BY kind, record_id
