WITH bronze AS (SELECT * FROM raw_claims),
delivered AS (
    SELECT ingest_date, count(*) - count(claim_id) AS null_claim_ids,
           count(*) - count(service_date) AS null_service_dates,
           count(*) FILTER (billed_amount <= 0) AS negative_amounts
    FROM ${typed_rows}
    GROUP BY ingest_date
),
cleaned AS (SELECT ingest_date, count(*) AS size, sum(is_denied) AS denials FROM ${daily_batches} GROUP BY ingest_date)
SELECT delivered.*, null_claim_ids + null_service_dates + negative_amounts = 0 AS raw_passed,
       coalesce(size, 0) AS total_rows, floor(10000 * denials / size + 0.5) / 100 AS denial_rate_pct
FROM delivered LEFT JOIN cleaned USING (ingest_date)
