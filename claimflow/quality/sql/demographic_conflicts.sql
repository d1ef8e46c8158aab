WITH compared AS (
    SELECT patient_id, hl7.file_id AS hl7_file_id, fhir.run_date AS fhir_run_date,
           lower(trim(fhir.family_name, ' ')) <> lower(trim(hl7.family_name, ' ')) AS family_name,
           lower(trim(fhir.given_name, ' ')) <> lower(trim(hl7.given_name, ' ')) AS given_name,
           lower(trim(fhir.city, ' ')) <> lower(trim(hl7.city, ' ')) AS city,
           fhir.birth_date <> hl7.birth_date AS birth_date,
           (fhir.gender = 'male' AND sex = 'F') OR (fhir.gender = 'female' AND sex = 'M') AS gender
    FROM ${fhir_patients_load} AS fhir JOIN ${hl7_patients_load} AS hl7 USING (patient_id)
)
SELECT patient_id, field_name, hl7_file_id, fhir_run_date
FROM compared UNPIVOT (differs FOR field_name IN (family_name, given_name, city, birth_date, gender))
WHERE differs
