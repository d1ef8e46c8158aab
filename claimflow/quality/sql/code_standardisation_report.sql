SELECT column_name, raw_value,
       if(column_name = 'status', upper(raw_value), trim(upper(raw_value), ' ')) AS standard_value,
       count(*) AS row_count, count(DISTINCT provider_npi) AS provider_count, max(ingest_date) AS last_seen
FROM raw_claims UNPIVOT (raw_value FOR column_name IN (diagnosis_code, procedure_code, status))
WHERE raw_value <> standard_value
GROUP BY ALL
