WITH diagnoses AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY segment_no)::INTEGER AS diagnosis_no,
           patient_id, event_type, event_time,
           trim(upper(parts[3][1]), ' ') AS diagnosis_code, parts[3][2] AS diagnosis_description
    FROM ${kept_messages} JOIN ${decoded_segments} USING (file_id)
    WHERE segment_type = 'DG1'
)
SELECT diagnoses.*,
       CASE WHEN listed.diagnosis_code IS NULL THEN 'unknown_code'
            WHEN listed.diagnosis_description = diagnoses.diagnosis_description THEN 'ok'
            ELSE 'other_description' END AS code_check
FROM diagnoses
LEFT JOIN diagnosis_codes AS listed ON listed.diagnosis_code = diagnoses.diagnosis_code
