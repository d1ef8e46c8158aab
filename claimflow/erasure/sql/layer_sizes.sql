-- Rows, billing and patients by table and month, for the layers that a relation `bronze` gives.
WITH silver AS MATERIALIZED (SELECT *, date_trunc('month', service_date)::DATE AS month FROM ${silver_rows}),
gold AS (
    SELECT 'claims_summary' AS table_name, service_month AS month, total_billed, unique_patients FROM ${summary_rows}
    UNION ALL
    SELECT 'provider_scorecard', NULL, sum(billed_amount), count(DISTINCT patient_id)
    FROM silver GROUP BY provider_name, provider_npi
    UNION ALL
    SELECT 'diagnosis_trends', month, sum(billed_amount), count(DISTINCT patient_id)
    FROM silver GROUP BY month, diagnosis_code, diagnosis_description
)
SELECT table_name, month, count(*) AS size, sum(total_billed) AS billed, sum(unique_patients)::BIGINT AS patients
FROM gold GROUP BY ALL
UNION ALL
SELECT 'silver', month, count(*), sum(billed_amount), count(DISTINCT patient_id) FROM silver GROUP BY month
UNION ALL
SELECT 'bronze', date_trunc('month', ingest_date)::DATE, count(*), NULL, count(DISTINCT patient_id)
FROM bronze GROUP BY 2
