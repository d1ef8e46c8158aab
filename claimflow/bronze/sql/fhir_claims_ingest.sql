SELECT * EXCLUDE (prior_auth_id, copay_amount) REPLACE (
    CASE WHEN regexp_full_match(billed_amount, ${decimal_pattern}) AND isfinite(try_cast(billed_amount AS DOUBLE))
         THEN try_cast(billed_amount AS DOUBLE) END AS billed_amount,
    CASE WHEN regexp_full_match(approved_amount, ${decimal_pattern}) AND isfinite(try_cast(approved_amount AS DOUBLE))
         THEN try_cast(approved_amount AS DOUBLE) END AS approved_amount,
    CASE WHEN regexp_full_match(patient_responsibility, ${decimal_pattern})
              AND isfinite(try_cast(patient_responsibility AS DOUBLE))
         THEN try_cast(patient_responsibility AS DOUBLE) END AS patient_responsibility
)
FROM ${delivered_claims}
