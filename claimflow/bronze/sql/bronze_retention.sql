SELECT ingest_date, count(*) AS rows_before,
       if(ingest_date >= DATE '2024-01-01', 'kept', 'purged') AS action,
       if(ingest_date >= DATE '2024-01-01', count(*), 0) AS rows_after
FROM raw_claims
GROUP BY ingest_date
