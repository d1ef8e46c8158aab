WITH bronze AS (SELECT * FROM raw_claims)
SELECT coalesce(ingested_at::DATE, ingest_date) AS window_date, sent._source AS source, count(*) AS row_count,
       count(*) FILTER (valid) AS valid_rows, count(*) - count(claim_id) AS null_ids,
       count(*) - count(*) FILTER (billed_amount > 0) AS bad_amounts, count(*) - count(service_date) AS bad_dates,
       count(*) - count(*) FILTER (claim_status IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED')) AS bad_statuses,
       valid_rows < 0.9 * row_count AS alert
FROM ${typed_rows}
GROUP BY 1, 2
