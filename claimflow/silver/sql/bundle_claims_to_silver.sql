WITH bronze AS (
    SELECT claim_id AS id, patient_id, if(status = 'active', 'PENDING', status) AS status,
           service_date::VARCHAR AS service_date, provider_name, provider_npi, diagnosis_code,
           list_filter(json_extract(resource, '$.diagnosis[*]'), lambda d: (d ->> '$.sequence') = '1')[1]
               ->> '$.diagnosisCodeableConcept.coding[0].display' AS diagnosis_description,
           resource ->> '$.item[0].productOrService.coding[0].code' AS procedure_code,
           resource ->> '$.item[0].productOrService.coding[0].display' AS procedure_description,
           billed_amount::VARCHAR AS billed_amount, NULL::VARCHAR AS approved_amount, insurance_plan,
           run_date::VARCHAR AS _ingested_at, run_date AS ingest_date
    FROM ${fhir_bundle_claims_ingest}
    JOIN ${bundle_entries} USING (file_id, entry_no)
    JOIN fhir_bundles USING (file_id)
)
SELECT * FROM ${silver_rows}
