-- The claims summary of a relation `silver`.
SELECT date_trunc('month', service_date)::DATE AS service_month, diagnosis_code, diagnosis_description, provider_name,
       insurance_plan, claim_status, count(*) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
       sum(billed_amount) AS total_billed, sum(approved_amount) AS total_approved, avg(approved_amount) AS avg_approved,
       sum(patient_responsibility) AS total_patient_responsibility, sum(is_denied)::BIGINT AS denied_count,
       floor(10000 * sum(is_denied) / count(*) + 0.5) / 100 AS denial_rate_pct
FROM silver
GROUP BY 1, 2, 3, 4, 5, 6
