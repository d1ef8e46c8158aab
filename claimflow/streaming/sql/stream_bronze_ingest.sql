WITH files AS (SELECT file_id, run_date, regexp_full_match(body, '\s*\[\s*\]\s*') AS is_empty_list FROM claim_files)
SELECT file_id, run_date AS ingest_date,
       if(count(claims.file_id) > 0 OR any_value(is_empty_list), 'landed', 'quarantined') AS outcome,
       count(claims.file_id) AS bronze_rows, count(DISTINCT id) AS distinct_ids
FROM files LEFT JOIN ${delivered_claims} AS claims USING (file_id)
GROUP BY file_id, run_date
