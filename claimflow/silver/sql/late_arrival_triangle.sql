WITH arrivals AS (SELECT id AS claim_id, min(ingest_date) AS arrival FROM raw_claims GROUP BY id),
cells AS (
    SELECT date_trunc('month', service_date)::DATE AS service_month,
           datediff('month', service_date, arrival)::INTEGER AS lag_months,
           count(*) AS claim_count, sum(billed_amount) AS total_billed
    FROM ${bronze_to_silver} JOIN arrivals USING (claim_id)
    GROUP BY 1, 2
)
SELECT *, (sum(claim_count) OVER (PARTITION BY service_month ORDER BY lag_months))::BIGINT AS cumulative_claims,
       cumulative_claims / sum(claim_count) OVER (PARTITION BY service_month) AS completion
FROM cells
