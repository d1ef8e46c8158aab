WITH marked AS (
    SELECT *, coalesce(service_date - lag(service_date) OVER (
        PARTITION BY patient_id, diagnosis_code ORDER BY service_date
    ) > 30, true) AS opens
    FROM ${bronze_to_silver}
    WHERE patient_id IS NOT NULL AND diagnosis_code IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id, diagnosis_code ORDER BY service_date) AS n
    FROM marked
)
SELECT patient_id, diagnosis_code, n::INTEGER AS episode_no, min(service_date) AS start_date,
       max(service_date) AS end_date, count(*) AS claim_count, count(DISTINCT provider_npi) AS provider_count,
       sum(billed_amount) AS total_billed
FROM numbered
GROUP BY ALL
