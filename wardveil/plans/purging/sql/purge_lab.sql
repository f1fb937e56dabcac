SELECT 'person' AS kind, lab_person_id AS row_id, last_name AS label,
       false AS has_patient_record, 0 AS detail_count
FROM lab_person
WHERE is_provider
UNION ALL
SELECT DISTINCT 'event', event_id, category, NULL, NULL
FROM event_records
WHERE db_name = 'lab' AND category IS DISTINCT FROM 'patient'
UNION ALL
SELECT 'marker', row_id, entry_name, NULL, NULL
FROM master_data
WHERE entity = 'marker' AND db_name = 'lab'
  AND NOT regexp_matches(coalesce(entry_name, ''), 'atomfeed/(patient|encounter)/recent')
