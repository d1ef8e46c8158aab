WITH batch AS ${delivered_batch}
SELECT * FROM ${bronze_to_silver} WHERE claim_id NOT IN (SELECT claim_id FROM batch)
UNION ALL
SELECT * FROM batch
