SELECT CASE grouping(insurance_plan, service_year, service_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'plan' ELSE 'all' END AS level,
       insurance_plan, service_year, service_month, count(*) AS claim_count,
       count(*) FILTER (claim_status = 'APPROVED') AS approved_claims,
       count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       count(*) FILTER (claim_status = 'PENDING') AS pending_claims,
       count(*) FILTER (claim_status = 'ADJUSTED') AS adjusted_claims,
       count(DISTINCT patient_id) AS unique_patients, sum(billed_amount) AS total_billed,
       sum(coalesce(approved_amount, 0)) AS total_approved, sum(patient_responsibility) AS total_patient_responsibility
FROM ${bronze_to_silver}
GROUP BY ROLLUP (insurance_plan, service_year, service_month)
HAVING count(*) > 0
