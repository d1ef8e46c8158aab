WITH rewritten AS (
    SELECT *,
           if(regexp_full_match(billed_amount, '\d{1,3}(,\d{3})+\.\d+'), replace(billed_amount, ',', ''), billed_amount)
               AS new_amount,
           CASE WHEN regexp_full_match(service_date, '\d{8}')
                THEN service_date[:4] || '-' || service_date[5:6] || '-' || service_date[7:]
                WHEN regexp_full_match(service_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') THEN service_date[:10]
                ELSE service_date END AS new_date,
           trim(status, ' ') AS new_status
    FROM raw_claims
),
bronze AS (
    SELECT * REPLACE (new_amount AS billed_amount, new_date AS service_date, new_status AS status),
           concat_ws(
               ',',
               if(new_amount <> rewritten.billed_amount, 'billed_amount', NULL),
               if(new_date <> rewritten.service_date, 'service_date', NULL),
               if(new_status <> rewritten.status, 'status', NULL)
           ) AS repairs
    FROM rewritten
)
SELECT * EXCLUDE (sent, ingest_date, precedence), sent.repairs AS repairs
FROM ${ranked_rows}
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY precedence, sent.repairs) = 1 AND sent.repairs <> ''
