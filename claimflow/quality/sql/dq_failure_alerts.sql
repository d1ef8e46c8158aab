WITH bronze AS (SELECT * FROM raw_claims),
batches AS (SELECT ingest_date, count(*) AS batch_rows FROM raw_claims GROUP BY ingest_date),
results AS (
    SELECT ingest_date, rule, count(passes) AS evaluated, count(*) FILTER (NOT passes) AS failed
    FROM ${bronze_verdicts}
    GROUP BY ALL
    UNION ALL
    SELECT ingest_date, 'row_count', batch_rows, if(batch_rows BETWEEN 1000 AND 10000000, 0, 1) FROM batches
)
SELECT ingest_date, rule, 'bronze' AS layer, batch_rows, evaluated, failed
FROM results JOIN batches USING (ingest_date)
WHERE failed > 0
