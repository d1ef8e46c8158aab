WITH texts AS (
    SELECT * FROM ${bronze_to_silver}
    UNPIVOT (text FOR column_name IN (patient_name, patient_dob, diagnosis_description, procedure_description))
),
searched AS (SELECT * FROM texts JOIN ${fhir_patients_load} USING (patient_id) WHERE text <> 'REDACTED')
SELECT claim_id, column_name, 'name' AS phi_kind, provider_npi
FROM searched
WHERE length(trim(family_name, ' ')) >= 3 AND contains(lower(text), lower(trim(family_name, ' ')))
UNION ALL
SELECT claim_id, column_name, 'birth_date', provider_npi FROM searched WHERE contains(text, birth_date::VARCHAR)
