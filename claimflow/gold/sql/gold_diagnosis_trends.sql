SELECT service_year AS year, service_month AS month, diagnosis_code, diagnosis_description, count(*) AS claim_count,
       count(DISTINCT patient_id) AS patient_count, sum(billed_amount) AS total_cost,
       avg(billed_amount) AS avg_cost_per_claim
FROM ${bronze_to_silver}
GROUP BY ALL
ORDER BY 1, 2, claim_count DESC
