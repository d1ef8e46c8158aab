WITH conditions AS (
    SELECT patient_id, diagnosis_code, count(DISTINCT service_date) AS visit_days,
           max(service_date) AS last_service_date
    FROM ${bronze_to_silver} JOIN diagnosis_codes USING (diagnosis_code)
    WHERE chronic AND patient_id IS NOT NULL AND service_date < DATE '2026-01-01'
    GROUP BY ALL
),
labs AS (
    SELECT patient_id, max(collected_at)::DATE AS last_lab_date
    FROM ${lab_results_load}
    WHERE collected_at < TIMESTAMP '2026-01-01'
    GROUP BY patient_id
)
SELECT * FROM conditions LEFT JOIN labs USING (patient_id)
WHERE visit_days >= 2 AND greatest(last_service_date, last_lab_date) < DATE '2025-01-01'
