WITH claims AS (SELECT *, json_extract(resource, '$.item[*]') AS items FROM ${bundle_entries} WHERE kind = 'Claim'),
lines AS (
    SELECT file_id, entry_no, resource, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM claims
)
SELECT file_id, entry_no, item_no::INTEGER AS item_no, resource ->> '$.id' AS claim_id,
       item ->> '$.productOrService.coding[0].code' AS procedure_code,
       item ->> '$.productOrService.coding[0].display' AS procedure_description,
       try_cast(item ->> '$.net.value' AS DOUBLE) AS net_amount,
       list_filter(
           json_extract(resource, '$.diagnosis[*]'),
           lambda d: (d ->> '$.sequence') = (item ->> '$.diagnosisSequence[0]')
       )[1] ->> '$.diagnosisCodeableConcept.coding[0].code' AS diagnosis_code
FROM lines
