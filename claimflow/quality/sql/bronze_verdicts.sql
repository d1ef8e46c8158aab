-- One row per row of a relation `bronze` and rule over rows: `passes` is null where the rule does not apply.
SELECT ingest_date, unnest([
    {'rule': 'id_not_null', 'passes': sent.id IS NOT NULL},
    {'rule': 'service_date_not_null', 'passes': sent.service_date IS NOT NULL},
    {'rule': 'service_date_format', 'passes': if(sent.service_date IS NULL, NULL, service_date IS NOT NULL)},
    {'rule': 'billed_between',
     'passes': if(sent.billed_amount IS NULL, NULL, coalesce(billed_amount BETWEEN 0 AND 1000000, false))},
    {'rule': 'billed_positive', 'passes': if(sent.billed_amount IS NULL, NULL, coalesce(billed_amount > 0, false))},
    {'rule': 'diagnosis_format', 'passes': regexp_full_match(sent.diagnosis_code, '[A-Z][0-9]{2,3}(\.[0-9]{1,4})?')},
    {'rule': 'status_in_set', 'passes': sent.status IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED')},
    {'rule': 'source_is_fhir', 'passes': sent._source = 'FHIR_R4'},
    {'rule': 'approved_within_billed', 'passes': if(approved_amount > 0, approved_amount <= billed_amount, NULL)}
], recursive := true)
FROM ${typed_rows}
