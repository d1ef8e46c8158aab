WITH bronze AS (SELECT * FROM raw_claims),
traits AS (
    SELECT date_trunc('month', ingest_date)::DATE AS ingest_month,
           unnest(['status', 'insurance_plan', 'source', 'diagnosis_chapter', 'billed_digits']) AS trait,
           unnest([
               sent.status, insurance_plan, sent._source, diagnosis_code[:1],
               length(try_cast(trunc(abs(billed_amount)) AS BIGINT)::VARCHAR)::VARCHAR
           ]) AS value
    FROM ${typed_rows}
),
totals AS (SELECT ingest_month, trait, count(*) AS row_count FROM traits GROUP BY ALL),
shares AS (
    SELECT ingest_month, trait, value, count(*) / any_value(row_count) AS share
    FROM traits JOIN totals USING (ingest_month, trait)
    GROUP BY ALL
),
gains AS (
    SELECT now.ingest_month, now.trait, greatest(now.share - coalesce(before.share, 0), 0) AS gain
    FROM shares AS now
    LEFT JOIN shares AS before
        ON before.ingest_month = now.ingest_month - INTERVAL 1 MONTH AND before.trait = now.trait
        AND before.value IS NOT DISTINCT FROM now.value
)
SELECT now.ingest_month, now.trait, now.row_count, before.row_count AS previous_row_count,
       sum(gain) AS shifted_share, max(gain) AS largest_gain, round(sum(gain), 9) > 0.1 AS alert
FROM totals AS now
JOIN totals AS before ON before.ingest_month = now.ingest_month - INTERVAL 1 MONTH AND before.trait = now.trait
JOIN gains ON gains.ingest_month = now.ingest_month AND gains.trait = now.trait
GROUP BY ALL
