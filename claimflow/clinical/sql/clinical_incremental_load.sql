-- After each run the tables are a full load of the files so far. The fourth run brings no new file.
WITH states AS MATERIALIZED (
    (WITH hl7_messages AS (FROM main.hl7_messages WHERE run_date < DATE '2026-01-01'),
          lab_files AS (FROM main.lab_files WHERE run_date < DATE '2026-01-01')
     SELECT 1 AS run_no, * FROM ${clinical_rows})
    UNION ALL
    (WITH hl7_messages AS (FROM main.hl7_messages WHERE run_date < DATE '2026-02-01'),
          lab_files AS (FROM main.lab_files WHERE run_date < DATE '2026-02-01')
     SELECT 2, * FROM ${clinical_rows})
    UNION ALL
    SELECT unnest([3, 4]), * FROM ${clinical_rows}
),
compared AS (
    SELECT run_no, table_name, later.patient_id, later.content AS new, earlier.content AS old
    FROM states AS later
    FULL JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM states) AS earlier USING (run_no, table_name, key)
),
every_table AS (
    SELECT run_no, unnest(['visits', 'patients', 'diagnoses', 'labs']) AS table_name
    FROM (SELECT unnest([1, 2, 3, 4]) AS run_no)
)
SELECT run_no, table_name, count(new) FILTER (old IS NULL) AS inserted, count(*) FILTER (new <> old) AS updated,
       count(old) FILTER (new IS NULL) AS removed, count(new) AS row_count, count(DISTINCT patient_id) AS patient_count
FROM every_table LEFT JOIN compared USING (run_no, table_name)
GROUP BY run_no, table_name
