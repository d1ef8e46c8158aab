WITH entries AS ${bundle_entries},
patients AS (
    SELECT file_id, url, first(resource ->> '$.id' ORDER BY entry_no) AS id
    FROM entries
    WHERE kind = 'Patient'
    GROUP BY ALL
),
claims AS (
    SELECT file_id, entry_no, resource,
           resource ->> '$.patient.reference' AS patient,
           left(resource ->> '$.billablePeriod.start', 10) AS start,
           list_filter(json_extract(resource, '$.insurance[*]'), lambda i: (i ->> '$.focal') = 'true')[1] AS insurance,
           list_filter(json_extract(resource, '$.diagnosis[*]'), lambda d: (d ->> '$.sequence') = '1')[1] AS diagnosis
    FROM entries
    WHERE kind = 'Claim'
)
SELECT claims.file_id, entry_no, resource ->> '$.id' AS claim_id, resource ->> '$.status' AS status,
       CASE WHEN starts_with(patient, 'Patient/') THEN patient[9:] ELSE patients.id END AS patient_id,
       CASE WHEN regexp_full_match(start, '\d{4}-\d\d-\d\d') THEN try_cast(start AS DATE) END AS service_date,
       resource ->> '$.provider.identifier.value' AS provider_npi,
       resource ->> '$.provider.display' AS provider_name,
       insurance ->> '$.coverage.display' AS insurance_plan,
       diagnosis ->> '$.diagnosisCodeableConcept.coding[0].code' AS diagnosis_code,
       try_cast(resource ->> '$.total.value' AS DOUBLE) AS billed_amount,
       coalesce(json_array_length(resource, '$.item'), 0)::INTEGER AS item_count
FROM claims
LEFT JOIN patients ON patients.file_id = claims.file_id AND patients.url = claims.patient
