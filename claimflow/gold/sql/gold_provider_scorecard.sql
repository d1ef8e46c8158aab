SELECT provider_name, provider_npi, count(*) AS total_claims, count(DISTINCT patient_id) AS total_patients,
       sum(billed_amount) AS total_billed, avg(billed_amount) AS avg_claim_amount,
       sum(is_denied)::BIGINT AS total_denials,
       floor(10000 * sum(is_denied) / count(*) + 0.5) / 100 AS denial_rate_pct,
       count(DISTINCT diagnosis_code) AS unique_diagnoses_treated
FROM ${bronze_to_silver}
GROUP BY provider_name, provider_npi
ORDER BY total_claims DESC
