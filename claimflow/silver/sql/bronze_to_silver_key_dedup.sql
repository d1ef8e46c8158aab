WITH bronze AS (SELECT * FROM raw_claims)
SELECT claim_id, patient_id, sent.service_date AS service_date_text,
       CASE WHEN regexp_full_match(sent.service_date, '\d{8}')
            THEN try_strptime(sent.service_date, '%Y%m%d')::DATE END AS service_date,
       'REDACTED' AS patient_name, 'REDACTED' AS patient_dob, diagnosis_code, billed_amount
FROM ${typed_rows}
WHERE claim_id IS NOT NULL AND billed_amount > 0
QUALIFY row_number() OVER (
    PARTITION BY claim_id, patient_id, sent.service_date ORDER BY billed_amount DESC, diagnosis_code NULLS FIRST
) = 1
