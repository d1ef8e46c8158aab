WITH delivered AS ${delivered_claims},
first_batch AS (
    WITH bronze AS (SELECT * FROM delivered WHERE ingest_date < DATE '2026-02-01') SELECT * FROM ${silver_rows}
),
second_batch AS (
    WITH bronze AS (SELECT * FROM delivered WHERE ingest_date >= DATE '2026-02-01') SELECT * FROM ${silver_rows}
),
writes AS (
    SELECT *, 0 AS run FROM ${bronze_to_silver}
    UNION ALL SELECT *, 1 FROM first_batch
    UNION ALL SELECT *, 2 FROM second_batch
)
SELECT service_year, service_month, count(*) AS claim_count, sum(billed_amount) AS total_billed,
       sum(is_denied)::BIGINT AS denied_count, count(*) FILTER (run = 1) AS from_first_run,
       count(*) FILTER (run = 2) AS from_second_run
FROM (SELECT * FROM writes QUALIFY run = max(run) OVER (PARTITION BY claim_id))
GROUP BY ALL
