-- The silver rows of a relation `bronze`, with the two fields that the feed has gained.
SELECT * EXCLUDE (sent, ingest_date, precedence), sent.prior_auth_id AS prior_auth_id,
       CASE WHEN regexp_full_match(sent.copay_amount, ${decimal_pattern})
                 AND isfinite(try_cast(sent.copay_amount AS DOUBLE))
            THEN try_cast(sent.copay_amount AS DOUBLE) END AS copay_amount
FROM ${ranked_rows}
QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY precedence, prior_auth_id NULLS FIRST, copay_amount NULLS FIRST
) = 1
