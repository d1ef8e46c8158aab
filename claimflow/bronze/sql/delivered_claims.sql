-- The claims of the claim files as bronze keeps them, all as text, with two fields that the feed has gained.
SELECT file_id, run_date AS ingest_date,
       claim ->> 'id' AS id,
       claim ->> 'resourceType' AS resourcetype,
       claim ->> 'patient_id' AS patient_id,
       claim ->> 'status' AS status,
       claim ->> 'service_date' AS service_date,
       claim ->> 'provider_name' AS provider_name,
       claim ->> 'provider_npi' AS provider_npi,
       claim ->> 'diagnosis_code' AS diagnosis_code,
       claim ->> 'diagnosis_description' AS diagnosis_description,
       claim ->> 'procedure_code' AS procedure_code,
       claim ->> 'procedure_description' AS procedure_description,
       claim ->> 'billed_amount' AS billed_amount,
       claim ->> 'approved_amount' AS approved_amount,
       claim ->> 'patient_responsibility' AS patient_responsibility,
       claim ->> 'insurance_plan' AS insurance_plan,
       claim ->> 'patient_name' AS patient_name,
       claim ->> 'patient_dob' AS patient_dob,
       claim ->> '_source' AS _source,
       claim ->> '_ingested_at' AS _ingested_at,
       claim ->> 'prior_auth_id' AS prior_auth_id,
       claim ->> 'copay_amount' AS copay_amount
FROM ${claim_objects}
