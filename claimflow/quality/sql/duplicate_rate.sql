WITH identified AS (
    SELECT id, raw_claims AS whole_row, date_trunc('month', ingest_date)::DATE AS ingest_month
    FROM raw_claims
    WHERE id IS NOT NULL
)
SELECT ingest_month, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT whole_row) AS exact_copies,
       (row_count - distinct_ids) / nullif(row_count, 0) AS duplicate_rate
FROM identified
GROUP BY ROLLUP (ingest_month)
