WITH treats AS (
    SELECT provider_npi, patient_id, count(*) OVER (PARTITION BY provider_npi) AS patients
    FROM ${bronze_to_silver}
    WHERE provider_npi IS NOT NULL AND patient_id IS NOT NULL
    GROUP BY provider_npi, patient_id
)
SELECT a.provider_npi AS provider_a, b.provider_npi AS provider_b, count(*) AS shared_patients,
       a.patients AS patients_a, b.patients AS patients_b, count(*) / (a.patients + b.patients - count(*)) AS overlap
FROM treats AS a JOIN treats AS b ON a.patient_id = b.patient_id AND a.provider_npi < b.provider_npi
GROUP BY a.provider_npi, b.provider_npi, a.patients, b.patients
HAVING count(*) >= 3
