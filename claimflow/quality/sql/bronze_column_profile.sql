WITH cells AS (
    -- The added row without a date counts nowhere. It keeps every column listed when the table is empty.
    SELECT * FROM (SELECT * FROM raw_claims UNION ALL BY NAME SELECT NULL::DATE AS ingest_date)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ingest_date))))
)
SELECT column_name, count(ingest_date) - count(text) AS null_count,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length,
       count(*) FILTER (regexp_full_match(text, ${decimal_pattern}) AND isfinite(try_cast(text AS DOUBLE)))
           AS number_count,
       count(try_cast(text AS DATE)) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001')
           AS date_count,
       count(try_cast(text AS TIMESTAMP)) FILTER (
           regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?') AND text >= '0001'
       ) AS timestamp_count,
       CASE WHEN number_count > count(text) / 2 THEN 'number'
            WHEN date_count > count(text) / 2 THEN 'date'
            WHEN timestamp_count > count(text) / 2 THEN 'timestamp'
            ELSE 'string' END AS detected_type
FROM cells
GROUP BY column_name
