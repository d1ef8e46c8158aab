WITH people AS (
    SELECT trim(upper(patient_id), ' ') AS patient_id, min(requested_on) AS first_asked
    FROM erasure_requests WHERE trim(patient_id, ' ') <> '' GROUP BY 1
),
files AS (
    SELECT 'claim_files' AS feed, file_id, run_date, upper(file_name) AS name, upper(body) AS text FROM claim_files
    UNION ALL SELECT 'fhir_bundles', file_id, run_date, upper(file_name), upper(body) FROM fhir_bundles
    UNION ALL SELECT 'hl7_messages', file_id, run_date, upper(file_name), upper(message) FROM hl7_messages
    UNION ALL SELECT 'lab_files', file_id, run_date, upper(file_name), upper(body) FROM lab_files
),
searched AS (
    SELECT patient_id, feed, file_id, run_date, first_asked, length(patient_id) AS size,
           unnest([false, true]) AS is_name, string_split(' ' || unnest([coalesce(text, ''), name]) || ' ', '') AS chars
    FROM people JOIN files ON contains(text, patient_id) OR contains(name, patient_id)
),
counted AS (
    SELECT * EXCLUDE (chars), len(list_filter(chars, lambda letter, place: CASE WHEN letter = patient_id[1] THEN
               list_aggregate(chars[place : place + size - 1], 'string_agg', '') = patient_id
               AND NOT regexp_matches(chars[place - 1] || chars[place + size], '[A-Z0-9]') END)) AS found
    FROM searched
)
SELECT patient_id, feed, file_id, run_date, max(found) FILTER (NOT is_name) AS mentions,
       max(found) FILTER (is_name) > 0 AS in_file_name, run_date > first_asked AS after_request
FROM counted
GROUP BY patient_id, feed, file_id, run_date, first_asked
HAVING max(found) > 0
