-- The rows of a relation `bronze` with their parsed values, the row as it was sent, and whether it is valid.
SELECT *,
       year(service_date)::INTEGER AS service_year,
       month(service_date)::INTEGER AS service_month,
       billed_amount - coalesce(approved_amount, 0) AS patient_responsibility,
       coalesce(claim_id IS NOT NULL AND service_date IS NOT NULL AND billed_amount > 0
                AND claim_status IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED'), false) AS valid
FROM (
    SELECT bronze AS sent, ingest_date, id AS claim_id, patient_id, provider_name, provider_npi,
           diagnosis_description, procedure_description, insurance_plan,
           CASE WHEN regexp_full_match(service_date, '\d{4}-\d\d-\d\d') AND service_date >= '0001'
                THEN try_cast(service_date AS DATE) END AS service_date,
           trim(upper(diagnosis_code), ' ') AS diagnosis_code,
           trim(upper(procedure_code), ' ') AS procedure_code,
           upper(status) AS claim_status,
           CASE WHEN status = 'DENIED' THEN 1 ELSE 0 END AS is_denied,
           CASE WHEN regexp_full_match(billed_amount, ${decimal_pattern})
                 AND isfinite(try_cast(billed_amount AS DOUBLE))
                THEN try_cast(billed_amount AS DOUBLE) END AS billed_amount,
           CASE WHEN regexp_full_match(approved_amount, ${decimal_pattern})
                 AND isfinite(try_cast(approved_amount AS DOUBLE))
                THEN try_cast(approved_amount AS DOUBLE) END AS approved_amount,
           CASE WHEN regexp_full_match(
                    _ingested_at,
                    ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)? *'
                ) AND trim(_ingested_at, ' ') >= '0001'
                THEN CASE WHEN regexp_matches(_ingested_at, ':.*[+-]')
                          THEN make_timestamp(epoch_us(try_cast(trim(_ingested_at, ' ') AS TIMESTAMPTZ)))
                          ELSE try_cast(trim(_ingested_at, ' ') AS TIMESTAMP) END
           END AS ingested_at
    FROM bronze
)
