WITH reported AS (
    WITH bronze AS (SELECT * FROM raw_claims WHERE ingest_date < DATE '2025-07-01')
    SELECT claim_id, date_trunc('month', service_date)::DATE AS month, billed_amount FROM ${silver_rows}
),
latest AS (SELECT claim_id, date_trunc('month', service_date)::DATE AS month, billed_amount FROM ${bronze_to_silver}),
leaving AS (
    SELECT r.month, count(*) AS claims, sum(r.billed_amount) AS billed, count(*) FILTER (r.month <> l.month) AS moved,
           count(*) FILTER (r.month = l.month AND r.billed_amount <> l.billed_amount) AS repriced
    FROM reported r JOIN latest l USING (claim_id)
    GROUP BY 1
),
arriving AS (
    SELECT l.month, count(*) AS claims, sum(l.billed_amount) AS billed, count(*) FILTER (r.month <> l.month) AS moved,
           count(*) FILTER (r.month IS NULL) AS late
    FROM latest l LEFT JOIN reported r USING (claim_id)
    GROUP BY 1
)
SELECT month AS service_month,
       coalesce(leaving.claims, 0) AS reported_claims, coalesce(leaving.billed, 0) AS reported_billed,
       coalesce(late, 0) AS late_claims, coalesce(arriving.moved, 0) AS moved_in,
       coalesce(leaving.moved, 0) AS moved_out, coalesce(repriced, 0) AS repriced_claims,
       coalesce(arriving.claims, 0) AS current_claims, coalesce(arriving.billed, 0) AS current_billed
FROM leaving FULL JOIN arriving USING (month)
