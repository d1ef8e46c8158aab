WITH first_day AS (SELECT min(run_date) AS run_date FROM claim_files),
landed AS (SELECT * FROM ${delivered_claims} WHERE ingest_date = (SELECT run_date FROM first_day)),
bronze AS (SELECT * FROM raw_claims UNION ALL BY NAME SELECT * FROM landed),
silver AS ${silver_rows},
gate AS (SELECT 100 * count(*) FILTER (success) / count(*) AS dq_score FROM ${silver_results})
SELECT (SELECT run_date FROM first_day) AS run_date,
       (SELECT count(*) FROM claim_files SEMI JOIN first_day USING (run_date)) AS file_count,
       (SELECT count(*) FROM landed) AS landed_rows,
       (SELECT count(*) FROM bronze) AS bronze_rows,
       (SELECT count(*) FROM silver) AS silver_rows,
       dq_score, dq_score >= 90 AS gold_loaded,
       if(gold_loaded, (SELECT count(*) FROM ${summary_rows}), NULL) AS summary_rows,
       if(gold_loaded, (SELECT count(DISTINCT (provider_name, provider_npi)) FROM silver), NULL) AS scorecard_rows,
       if(
           gold_loaded,
           (SELECT count(DISTINCT (service_year, service_month, diagnosis_code, diagnosis_description)) FROM silver),
           NULL
       ) AS trend_rows
FROM gate
