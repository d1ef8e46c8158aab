WITH people AS (SELECT patient_id, state, count(*) OVER (PARTITION BY state) AS population FROM ${fhir_patients_load})
SELECT state, service_year, diagnosis_code, listed.diagnosis_description, count(DISTINCT patient_id) AS patients,
       sum(billed_amount) AS total_billed, population, 1000 * patients / population AS per_1000
FROM ${bronze_to_silver}
JOIN people USING (patient_id)
JOIN diagnosis_codes AS listed USING (diagnosis_code)
WHERE chronic
GROUP BY 1, 2, 3, 4, population
