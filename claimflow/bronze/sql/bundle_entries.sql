-- One row per entry of a readable bundle.
WITH documents AS (SELECT file_id, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM fhir_bundles),
bundles AS (
    SELECT file_id, json_extract(document, '$.entry[*]') AS entries
    FROM documents
    WHERE (document ->> '$.resourceType') = 'Bundle'
)
SELECT file_id, entry_no::INTEGER AS entry_no, entry ->> '$.fullUrl' AS url,
       entry ->> '$.resource.resourceType' AS kind, entry -> '$.resource' AS resource
FROM (SELECT file_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM bundles)
