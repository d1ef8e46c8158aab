WITH files AS (
    SELECT 'claim_files' AS feed, file_id, run_date, body FROM claim_files
    UNION ALL SELECT 'fhir_bundles', file_id, run_date, body FROM fhir_bundles
    UNION ALL SELECT 'hl7_messages', file_id, run_date, message FROM hl7_messages
    UNION ALL SELECT 'lab_files', file_id, run_date, body FROM lab_files
)
SELECT feed, file_id, run_date, first_value(file_id) OVER copies AS original_file_id,
       (run_date - first_value(run_date) OVER copies)::INTEGER AS days_later, strlen(body)::INTEGER AS bytes
FROM files
WHERE body <> ''
WINDOW copies AS (PARTITION BY feed, body ORDER BY file_id)
QUALIFY file_id <> original_file_id
