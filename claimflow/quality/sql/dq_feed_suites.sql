-- Each rule is a column that is true, false, or null where the rule does not apply.
WITH exports AS (
    SELECT *,
           CASE WHEN regexp_full_match(birthdate, '\d{4}-\d\d-\d\d') AND birthdate >= '0001'
                THEN try_cast(birthdate AS DATE) END AS born
    FROM fhir_patients
),
patients AS (
    SELECT id IS NOT NULL AS id_not_null, coalesce(resourcetype = 'Patient', false) AS is_patient,
           coalesce(name[1].family <> '', false) AS has_family_name, gender IN ('male', 'female') AS gender_in_set,
           born IS NOT NULL AS birth_date_format, born <= run_date AS born_before_export
    FROM exports
),
bundle_files AS (
    SELECT coalesce((if(json_valid(body), body, NULL) ->> '$.resourceType') = 'Bundle', false) AS readable
    FROM fhir_bundles
),
bundled AS (
    SELECT claim_id IS NOT NULL AS claim_id_not_null, patient_id IS NOT NULL AS patient_resolved,
           service_date IS NOT NULL AS service_date_readable, coalesce(billed_amount > 0, false) AS billed_positive,
           item_count > 0 AS has_items
    FROM ${fhir_bundle_claims_ingest}
),
message_files AS (SELECT coalesce(starts_with(message, 'MSH|'), false) AS readable FROM hl7_messages),
events AS (
    SELECT patient_id IS NOT NULL AS has_patient_id, pv1 IS NOT NULL AS has_visit_segment,
           event_type IN ('A01', 'A03', 'A08') AS event_type_in_set, event_time IS NOT NULL AS event_time_readable
    FROM ${message_events}
),
results AS (
    SELECT patient_id IS NOT NULL AS has_patient_id, result_value IS NOT NULL AS value_readable,
           collected_at IS NOT NULL AS collected_at_readable, ref_low <= ref_high AS range_in_order
    FROM ${lab_results_load}
),
counts AS (
    SELECT 'fhir_patients' AS layer, [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM patients
    UNION ALL BY NAME
    SELECT 'fhir_bundles' AS layer, [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM bundle_files
    UNION ALL BY NAME
    SELECT 'fhir_bundles' AS layer, [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM bundled
    UNION ALL BY NAME
    SELECT 'hl7_messages' AS layer, [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM message_files
    UNION ALL BY NAME
    SELECT 'hl7_messages' AS layer, [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM events
    UNION ALL BY NAME
    SELECT 'lab_files' AS layer, [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM results
)
SELECT layer, rule, pair[1] AS evaluated, pair[2] AS failed, pair[2] = 0 AS success
FROM counts UNPIVOT (pair FOR rule IN (COLUMNS(* EXCLUDE (layer))))
