-- The rule results of a relation `silver`.
WITH failures AS (
    SELECT count(*) AS size, count(diagnosis_code) AS coded,
           count(*) FILTER (claim_id IS NULL) AS claim_id_not_null,
           count(*) FILTER (copies > 1) AS claim_id_unique,
           count(*) FILTER (service_date IS NULL) AS service_date_not_null,
           count(*) FILTER (billed_amount NOT BETWEEN 0 AND 1000000) AS billed_between,
           count(*) FILTER (billed_amount <= 0) AS billed_positive,
           count(*) FILTER (NOT regexp_full_match(diagnosis_code, '[A-Z]\d{2,3}(\.\d{1,4})?')) AS diagnosis_format,
           count(*) FILTER (claim_status NOT IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED')) AS status_in_set,
           count(*) FILTER (patient_name <> 'REDACTED') AS name_redacted,
           count(*) FILTER (patient_dob <> 'REDACTED') AS dob_redacted,
           if(count(*) BETWEEN 1000 AND 10000000, 0, 1)::BIGINT AS row_count
    FROM (SELECT *, count(*) OVER (PARTITION BY claim_id) AS copies FROM silver)
)
SELECT 'silver' AS layer, rule, if(rule = 'diagnosis_format', coded, size) AS evaluated, failed, failed = 0 AS success
FROM failures UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (size, coded))))
