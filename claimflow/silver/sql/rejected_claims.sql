WITH bronze AS (SELECT * FROM raw_claims)
SELECT sent.id AS id, patient_id, provider_npi, sent.status AS status, sent.service_date AS service_date,
       sent.billed_amount AS billed_amount, sent._ingested_at AS _ingested_at, ingest_date,
       concat_ws(',',
           if(claim_id IS NOT NULL, NULL, 'null_id'),
           if(typed.billed_amount > 0, NULL, 'bad_billed_amount'),
           if(typed.service_date IS NOT NULL, NULL, 'bad_service_date'),
           if(claim_status IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED'), NULL, 'bad_status')
       ) AS reasons
FROM ${typed_rows} AS typed
WHERE NOT valid
