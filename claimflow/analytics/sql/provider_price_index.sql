WITH priced AS (
    SELECT provider_npi, billed_amount, median(billed_amount) OVER (PARTITION BY procedure_code, service_year) AS usual
    FROM ${bronze_to_silver}
    WHERE procedure_code IS NOT NULL
)
SELECT provider_npi, count(*) AS claim_count, sum(billed_amount) AS total_billed, sum(usual) AS benchmark_billed,
       total_billed / benchmark_billed AS price_index, count(*) FILTER (billed_amount > usual) AS claims_above
FROM priced
WHERE provider_npi IS NOT NULL
GROUP BY provider_npi
