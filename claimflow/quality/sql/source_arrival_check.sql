WITH files AS (
    SELECT 'claim_files' AS feed, run_date, coalesce(strlen(body), 0) AS bytes FROM claim_files
    UNION ALL SELECT 'fhir_bundles', run_date, coalesce(strlen(body), 0) FROM fhir_bundles
    UNION ALL SELECT 'hl7_messages', run_date, coalesce(strlen(message), 0) FROM hl7_messages
    UNION ALL SELECT 'lab_files', run_date, coalesce(strlen(body), 0) FROM lab_files
),
calendar AS (
    SELECT feed, unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM files
    GROUP BY feed
)
SELECT feed, run_date, count(bytes) AS file_count, count(*) FILTER (bytes = 0) AS empty_files,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes, file_count > 0 AS passed
FROM calendar LEFT JOIN files USING (feed, run_date)
GROUP BY feed, run_date
