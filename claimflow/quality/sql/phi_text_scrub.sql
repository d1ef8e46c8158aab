WITH leaks AS (SELECT claim_id, list(column_name) AS leaking FROM ${phi_leak_audit} GROUP BY 1),
claims AS (
    SELECT silver.*,
           if(list_contains(leaking, 'diagnosis_description'),
              coalesce(diagnosis_codes.diagnosis_description, 'REDACTED'), silver.diagnosis_description) AS diagnosis,
           if(list_contains(leaking, 'procedure_description'),
              coalesce(procedure_codes.procedure_description, 'REDACTED'), silver.procedure_description) AS treatment
    FROM ${bronze_to_silver} silver
    LEFT JOIN leaks USING (claim_id)
    LEFT JOIN diagnosis_codes USING (diagnosis_code)
    LEFT JOIN procedure_codes USING (procedure_code)
)
SELECT * EXCLUDE (diagnosis, treatment)
         REPLACE (diagnosis AS diagnosis_description, treatment AS procedure_description),
       diagnosis IS DISTINCT FROM claims.diagnosis_description
           OR treatment IS DISTINCT FROM claims.procedure_description AS is_scrubbed
FROM claims
