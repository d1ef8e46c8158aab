-- Each day's rows, cleaned and reduced on their own.
WITH bronze AS (SELECT * FROM raw_claims)
SELECT * FROM ${ranked_rows}
QUALIFY row_number() OVER (PARTITION BY claim_id, ingest_date ORDER BY precedence) = 1
