WITH bronze AS (SELECT * FROM raw_claims),
moments AS (
    SELECT *,
           {'status': claim_status, 'day': service_date, 'billed': billed_amount, 'approved': approved_amount} AS state
    FROM ${ranked_rows}
    WHERE ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id, ingested_at ORDER BY precedence) = 1
),
openings AS (
    SELECT * FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY claim_id ORDER BY ingested_at)
)
SELECT claim_id, (row_number() OVER in_time)::INTEGER AS version_no, claim_status, service_date, billed_amount,
       approved_amount, ingested_at AS valid_from, lead(ingested_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY claim_id ORDER BY ingested_at)
