WITH claims AS (SELECT *, date_trunc('month', service_date)::DATE AS month FROM ${bronze_to_silver}),
labelled AS (
    SELECT *,
           if(count(DISTINCT patient_id) OVER (PARTITION BY month, diagnosis_code) >= 11, diagnosis_code, NULL) AS code
    FROM claims
),
cells AS (
    SELECT month, code, count(*) AS claims, count(DISTINCT patient_id) AS patients, sum(billed_amount) AS cost
    FROM labelled
    GROUP BY ALL
)
SELECT month, code AS diagnosis_code, claims AS claim_count, patients AS patient_count, cost AS total_cost,
       if(code IS NULL, 'pooled', 'shown') AS disclosure
FROM cells
WHERE patients >= 11
UNION ALL
SELECT month, NULL, NULL, NULL, NULL, 'withheld' FROM cells WHERE patients < 11
