SELECT date_trunc('month', service_date)::DATE AS month, diagnosis_code, provider_npi, count(*) AS claim_count,
       sum(billed_amount) AS total_billed, avg(approved_amount) AS avg_approved,
       count(DISTINCT patient_id) AS unique_patients
FROM ${bronze_to_silver}
GROUP BY ALL
