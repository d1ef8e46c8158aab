WITH rated AS (
    SELECT provider_npi, (claim_status = 'DENIED')::INTEGER AS denied,
           avg(denied) OVER (PARTITION BY procedure_code, insurance_plan) AS p
    FROM ${bronze_to_silver}
)
SELECT provider_npi, count(*) AS claim_count, sum(denied)::BIGINT AS denials, sum(p) AS expected_denials,
       round((denials - expected_denials) / nullif(sqrt(sum(p * (1 - p))), 0), 6) AS z_score,
       coalesce(z_score > 3, false) AS is_outlier
FROM rated
WHERE provider_npi IS NOT NULL
GROUP BY provider_npi
