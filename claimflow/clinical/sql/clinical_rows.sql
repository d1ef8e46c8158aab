-- Every row of the four clinical tables, as its key and its whole content.
SELECT 'visits' AS table_name, file_id::VARCHAR AS key, patient_id, to_json(whole) AS content
FROM ${hl7_visits_load} AS whole
UNION ALL SELECT 'patients', patient_id, patient_id, to_json(whole) FROM ${hl7_patients_load} AS whole
UNION ALL
SELECT 'diagnoses', file_id || '/' || diagnosis_no, patient_id, to_json(whole) FROM ${hl7_diagnoses_load} AS whole
UNION ALL SELECT 'labs', result_id, patient_id, to_json(whole) FROM ${lab_results_load} AS whole
