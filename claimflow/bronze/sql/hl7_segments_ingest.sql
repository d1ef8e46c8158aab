WITH messages AS (
    SELECT file_id, run_date, regexp_extract_all(message, '[^\r\n]+') AS segments
    FROM hl7_messages
    WHERE starts_with(message, 'MSH|')
),
lines AS (SELECT file_id, run_date, unnest(segments) AS line, generate_subscripts(segments, 1) AS n FROM messages)
SELECT file_id, n::INTEGER AS segment_no, run_date, string_split(line, '|')[1] AS segment_type,
       CASE WHEN starts_with(line, 'MSH|') THEN ['|'] ELSE [] END || string_split(line, '|')[2:] AS fields,
       len(fields)::INTEGER AS field_count
FROM lines
