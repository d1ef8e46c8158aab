WITH silver AS ${bronze_to_silver},
quartiles AS (
    SELECT procedure_code, quantile_cont(billed_amount, 0.25) AS q1, quantile_cont(billed_amount, 0.75) AS q3
    FROM silver
    GROUP BY procedure_code
)
SELECT claim_id, provider_npi, procedure_code, billed_amount, q3 + 3 * (q3 - q1) AS upper_fence,
       billed_amount / upper_fence AS times_fence
FROM silver JOIN quartiles USING (procedure_code)
WHERE billed_amount > upper_fence
