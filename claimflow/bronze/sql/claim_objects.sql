-- One row per claim object of a readable claim file.
WITH documents AS (
    SELECT file_id, run_date, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM claim_files
),
listed AS (
    SELECT file_id, run_date,
           CASE json_type(document)
               WHEN 'OBJECT' THEN [document]
               WHEN 'ARRAY' THEN json_extract(document, '$[*]')
           END AS claims
    FROM documents
)
SELECT file_id, run_date, unnest(claims) AS claim, generate_subscripts(claims, 1) AS claim_no
FROM listed
WHERE len(list_filter(claims, lambda claim: json_type(claim) = 'OBJECT')) = len(claims)
