WITH silver AS ${bronze_to_silver},
years AS (
    SELECT *, unnest((SELECT list(DISTINCT service_year) FROM silver)) AS service_year FROM ${fhir_patients_load}
),
population AS (SELECT *, service_year - year(birth_date) AS age FROM years)
SELECT service_year,
       CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
            WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age BETWEEN 50 AND 64 THEN '50-64'
            WHEN age >= 65 THEN '65+' ELSE 'unknown' END AS age_band,
       if(gender IN ('male', 'female'), gender, 'unknown') AS gender,
       count(DISTINCT population.patient_id) AS patients, count(DISTINCT silver.patient_id) AS active_patients,
       count(claim_id) AS claim_count, coalesce(sum(billed_amount), 0) AS total_billed,
       1000 * claim_count / patients AS claims_per_1000, 1000 * total_billed / patients AS billed_per_1000
FROM population LEFT JOIN silver USING (patient_id, service_year)
GROUP BY 1, 2, 3
