SELECT procedure_code, service_year, listed.procedure_description, count(*) AS claim_count,
       min(billed_amount) AS min_billed, quantile_cont(billed_amount, 0.25) AS p25,
       quantile_cont(billed_amount, 0.5) AS p50, quantile_cont(billed_amount, 0.75) AS p75,
       quantile_cont(billed_amount, 0.95) AS p95, max(billed_amount) AS max_billed
FROM ${bronze_to_silver} LEFT JOIN procedure_codes AS listed USING (procedure_code)
WHERE procedure_code IS NOT NULL
GROUP BY ALL
