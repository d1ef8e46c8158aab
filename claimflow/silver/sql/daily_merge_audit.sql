WITH batches AS ${daily_batches},
merges AS (
    SELECT later.ingest_date, earlier.claim_id IS NOT NULL AS matched,
           date_trunc('month', later.service_date) <> date_trunc('month', earlier.service_date) AS has_moved,
           coalesce(later.ingested_at, TIMESTAMP '-infinity') < earlier.ingested_at AS is_stale
    FROM batches AS later
    ASOF LEFT JOIN batches AS earlier ON later.claim_id = earlier.claim_id AND later.ingest_date > earlier.ingest_date
),
effects AS (
    SELECT ingest_date, count(*) FILTER (NOT matched) AS inserted, count(*) FILTER (matched) AS updated,
           count(*) FILTER (has_moved) AS moved, count(*) FILTER (is_stale) AS stale
    FROM (SELECT DISTINCT ingest_date FROM raw_claims) LEFT JOIN merges USING (ingest_date)
    GROUP BY ingest_date
)
SELECT *, (sum(inserted) OVER (ORDER BY ingest_date))::BIGINT AS silver_rows FROM effects
