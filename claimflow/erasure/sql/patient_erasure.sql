WITH named AS (
    SELECT *, nullif(trim(upper(patient_id), ' '), '') AS person,
           coalesce(person IN (SELECT trim(upper(patient_id), ' ') FROM erasure_requests), false) AS has_asked
    FROM raw_claims
),
remaining AS (
    SELECT * EXCLUDE (person, has_asked) FROM named
    WHERE NOT has_asked
      AND NOT coalesce(person IS NULL AND id <> '' AND id IN (SELECT id FROM named WHERE has_asked), false)
),
sizes AS (
    SELECT *, false AS is_after FROM (WITH bronze AS (SELECT * FROM raw_claims) SELECT * FROM ${layer_sizes})
    UNION ALL
    SELECT *, true FROM (WITH bronze AS (SELECT * FROM remaining) SELECT * FROM ${layer_sizes})
)
SELECT table_name, month,
       coalesce(max(size) FILTER (NOT is_after), 0) AS rows_before,
       coalesce(max(size) FILTER (is_after), 0) AS rows_after,
       if(table_name = 'bronze', NULL, coalesce(max(billed) FILTER (is_after), 0)) AS billed_after,
       coalesce(max(patients) FILTER (is_after), 0) AS patients_after
FROM sizes
GROUP BY table_name, month
