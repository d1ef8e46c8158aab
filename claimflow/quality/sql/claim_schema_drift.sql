WITH claims AS ${claim_objects},
expected AS (
    SELECT unnest(['billed_amount', 'approved_amount', 'patient_responsibility']) AS field_name,
           'number' AS expected_type
    UNION ALL
    SELECT unnest([
        'id', 'resourceType', 'patient_id', 'status', 'service_date', 'provider_name', 'provider_npi', 'diagnosis_code',
        'diagnosis_description', 'procedure_code', 'procedure_description', 'insurance_plan', 'patient_name',
        'patient_dob', '_source', '_ingested_at'
    ]), 'string'
),
present AS (
    SELECT run_date, file_id, claim_no, field_name,
           CASE json_type(claim, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
               WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number'
           END AS found_type
    FROM (SELECT *, unnest(json_keys(claim)) AS field_name FROM claims)
),
changes AS (
    SELECT run_date, file_id, field_name, if(expected_type IS NULL, 'added', 'type_changed') AS change, found_type
    FROM present LEFT JOIN expected USING (field_name)
    WHERE expected_type IS NULL OR found_type NOT IN (expected_type, 'null')
    UNION ALL
    SELECT run_date, file_id, field_name, 'missing', 'absent'
    FROM claims JOIN expected ON NOT list_contains(json_keys(claim), field_name)
)
SELECT run_date, field_name, change, found_type, count(*) AS claim_count, count(DISTINCT file_id) AS file_count
FROM changes
GROUP BY ALL
