WITH batch AS (WITH bronze AS ${delivered_claims} SELECT * FROM ${widened_rows})
SELECT * FROM batch
UNION ALL BY NAME
SELECT * FROM ${bronze_to_silver} WHERE claim_id NOT IN (SELECT claim_id FROM batch)
