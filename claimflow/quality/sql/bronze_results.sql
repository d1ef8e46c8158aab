-- The rule results of a relation `bronze`.
WITH rules AS (
    SELECT unnest([
        'id_not_null', 'service_date_not_null', 'service_date_format', 'billed_between', 'billed_positive',
        'diagnosis_format', 'status_in_set', 'source_is_fhir', 'approved_within_billed'
    ]) AS rule
),
results AS (
    SELECT rule, count(passes) AS evaluated, count(*) FILTER (NOT passes) AS failed
    FROM rules LEFT JOIN ${bronze_verdicts} USING (rule)
    GROUP BY rule
    UNION ALL
    SELECT 'row_count', count(*), if(count(*) BETWEEN 1000 AND 10000000, 0, 1) FROM bronze
)
SELECT 'bronze' AS layer, *, failed = 0 AS success FROM results
