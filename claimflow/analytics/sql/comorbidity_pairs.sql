WITH silver AS ${bronze_to_silver},
conditions AS (
    SELECT patient_id, diagnosis_code AS code, count(*) OVER (PARTITION BY diagnosis_code) AS patients
    FROM silver JOIN diagnosis_codes USING (diagnosis_code)
    WHERE chronic AND patient_id IS NOT NULL
    GROUP BY patient_id, diagnosis_code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM silver) / (a.patients * b.patients) AS lift
FROM conditions AS a JOIN conditions AS b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.patients, b.patients
