WITH masked AS (
    SELECT file_id, segment_no,
           [segment_type] || CASE segment_type
               WHEN 'MSH' THEN fields[2:]
               WHEN 'PID' THEN list_transform(fields, lambda field, n: if(n IN (5, 7, 11, 13), 'REDACTED', field))
               ELSE fields
           END AS pieces,
           if(segment_type = 'PID', len(list_filter([5, 7, 11, 13], lambda n: n <= field_count)), 0) AS replaced
    FROM ${hl7_segments_ingest}
)
SELECT file_id, string_agg(array_to_string(pieces, '|'), chr(10) ORDER BY segment_no) AS masked_message,
       sum(replaced)::INTEGER AS masked_fields
FROM masked
GROUP BY file_id
