-- The silver rows of a relation `bronze`.
SELECT * EXCLUDE (sent, ingest_date, precedence)
FROM ${ranked_rows}
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY precedence) = 1
