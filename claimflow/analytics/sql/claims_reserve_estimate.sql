WITH bronze AS (SELECT * FROM raw_claims WHERE ingest_date < DATE '2026-01-01'),
arrivals AS (SELECT id AS claim_id, min(ingest_date) AS arrival FROM bronze GROUP BY id),
claims AS (
    SELECT date_trunc('month', service_date)::DATE AS service_month, billed_amount,
           greatest(datediff('month', service_date, arrival), 0) AS delay,
           datediff('month', service_date, DATE '2025-12-01') AS age
    FROM ${silver_rows} JOIN arrivals USING (claim_id)
    WHERE age >= 0
),
steps AS (
    SELECT step, count(*) FILTER (delay <= step) / nullif(count(*) FILTER (delay < step), 0) AS growth
    FROM claims
    JOIN (SELECT unnest(range(1, datediff('month', min(ingest_date), DATE '2026-01-01'))) AS step FROM bronze)
        ON step <= age
    GROUP BY step
),
months AS (
    SELECT service_month, age, count(*) AS reported_claims, sum(billed_amount) AS reported_billed
    FROM claims WHERE age < 24 GROUP BY ALL
),
projected AS (SELECT *, (SELECT coalesce(product(growth), 1) FROM steps WHERE step > age) AS to_final FROM months)
SELECT service_month, reported_claims, reported_billed, 1 / to_final AS completion,
       reported_claims * (to_final - 1) AS unreported_claims, reported_billed * (to_final - 1) AS unreported_billed
FROM projected
