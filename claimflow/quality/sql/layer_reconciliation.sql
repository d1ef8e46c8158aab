WITH bronze AS (SELECT * FROM raw_claims),
classes AS (
    SELECT ingest_date, billed_amount, 'rejected' AS class FROM ${typed_rows} WHERE NOT valid
    UNION ALL
    SELECT ingest_date, billed_amount,
           if(row_number() OVER (PARTITION BY claim_id ORDER BY precedence, ingest_date) = 1, 'silver', 'superseded')
    FROM ${ranked_rows}
)
SELECT ingest_date, count(*) AS bronze_rows, count(*) FILTER (class = 'rejected') AS rejected_rows,
       count(*) FILTER (class = 'superseded') AS superseded_rows, count(*) FILTER (class = 'silver') AS silver_rows,
       coalesce(sum(billed_amount) FILTER (class = 'silver'), 0) AS silver_billed
FROM classes
GROUP BY ingest_date
