SELECT claim_id, first_value(claim_id) OVER service AS original_claim_id, patient_id, provider_npi, procedure_code,
       service_date, claim_status, billed_amount,
       billed_amount = first_value(billed_amount) OVER service AS same_amount,
       coalesce(approved_amount > 0 AND first_value(approved_amount) OVER service > 0, false) AS both_paid
FROM ${bronze_to_silver}
WHERE patient_id IS NOT NULL AND provider_npi IS NOT NULL AND procedure_code IS NOT NULL
WINDOW service AS (
    PARTITION BY patient_id, provider_npi, procedure_code, service_date ORDER BY ingested_at NULLS FIRST, claim_id
)
QUALIFY row_number() OVER service > 1
