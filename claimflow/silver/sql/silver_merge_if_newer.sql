WITH silver AS ${bronze_to_silver},
batch AS ${delivered_batch},
actions AS (
    SELECT coalesce(silver.claim_id, batch.claim_id) AS claim_id,
           CASE WHEN silver.claim_id IS NULL THEN 'inserted'
                WHEN batch.claim_id IS NULL THEN 'untouched'
                WHEN batch.ingested_at > coalesce(silver.ingested_at, TIMESTAMP '-infinity') THEN 'updated'
                ELSE 'skipped' END AS merge_action
    FROM silver FULL JOIN batch ON silver.claim_id = batch.claim_id
)
SELECT * FROM silver JOIN actions USING (claim_id) WHERE merge_action IN ('untouched', 'skipped')
UNION ALL
SELECT * FROM batch JOIN actions USING (claim_id) WHERE merge_action IN ('inserted', 'updated')
