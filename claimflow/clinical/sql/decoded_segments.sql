-- Each segment with `parts[field][component]`: the first repetition, unescaped, with empty text as null.
SELECT file_id, segment_no, segment_type,
       list_transform(fields, lambda field: list_transform(
           string_split(string_split(field, '~')[1], '^'),
           lambda component: nullif(array_to_string(list_transform(
               regexp_extract_all(component, '\\[FSTRE]\\|[^\\]+|\\'),
               lambda token: CASE token WHEN '\F\' THEN '|' WHEN '\S\' THEN '^' WHEN '\T\' THEN '&'
                                        WHEN '\R\' THEN '~' WHEN '\E\' THEN '\' ELSE token END
           ), ''), '')
       )) AS parts
FROM ${hl7_segments_ingest}
