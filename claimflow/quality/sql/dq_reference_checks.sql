WITH used AS (
    SELECT * FROM ${bronze_to_silver}
    UNPIVOT (missing_value FOR column_name IN (patient_id, provider_npi, diagnosis_code, procedure_code))
),
listed AS (
    SELECT 'patient_id' AS column_name, id AS missing_value FROM fhir_patients
    UNION ALL SELECT 'provider_npi', provider_npi FROM providers
    UNION ALL SELECT 'diagnosis_code', diagnosis_code FROM diagnosis_codes
    UNION ALL SELECT 'procedure_code', procedure_code FROM procedure_codes
)
SELECT column_name, missing_value, count(*) AS claim_count, sum(billed_amount) AS total_billed,
       min(service_date) AS first_service_date
FROM used ANTI JOIN listed USING (column_name, missing_value)
GROUP BY ALL
