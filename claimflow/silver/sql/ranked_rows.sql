-- The valid rows of a relation `bronze` in silver's layout. Of a claim's rows, the least `precedence` wins.
SELECT claim_id, patient_id, service_date, service_year, service_month, provider_name, provider_npi,
       diagnosis_code, diagnosis_description, procedure_code, procedure_description, claim_status, is_denied,
       billed_amount, approved_amount, patient_responsibility, insurance_plan,
       'REDACTED' AS patient_name, 'REDACTED' AS patient_dob, ingested_at, sent, ingest_date,
       rank() OVER (
           PARTITION BY claim_id
           ORDER BY ingested_at DESC NULLS LAST, billed_amount DESC, provider_npi NULLS FIRST, patient_id NULLS FIRST,
                    service_date, provider_name NULLS FIRST, diagnosis_code NULLS FIRST,
                    diagnosis_description NULLS FIRST, procedure_code NULLS FIRST, procedure_description NULLS FIRST,
                    claim_status, is_denied, approved_amount NULLS FIRST, patient_responsibility,
                    insurance_plan NULLS FIRST
       ) AS precedence
FROM ${typed_rows}
WHERE valid
