SELECT service_year, insurance_plan,
       row_number() OVER (
           PARTITION BY service_year, insurance_plan ORDER BY count(*) DESC, diagnosis_code NULLS FIRST
       )::INTEGER AS position,
       diagnosis_code, count(*) AS claim_count, sum(billed_amount) AS total_billed,
       count(*) / sum(count(*)) OVER (PARTITION BY service_year, insurance_plan) AS claim_share
FROM ${bronze_to_silver}
GROUP BY service_year, insurance_plan, diagnosis_code
QUALIFY position <= 5
