WITH segments AS ${hl7_segments_ingest},
expected (segment_type, expected_count) AS (VALUES ('MSH', 12), ('EVN', 2), ('PID', 11), ('PV1', 6), ('DG1', 4)),
messages AS (SELECT file_id, run_date, nullif(fields[4], '') AS facility FROM segments WHERE segment_no = 1),
changes AS (
    SELECT file_id, segment_type,
           CASE WHEN expected_count IS NULL THEN 'new_segment'
                WHEN field_count > expected_count THEN 'more_fields'
                WHEN field_count < expected_count THEN 'fewer_fields' END AS change
    FROM segments LEFT JOIN expected USING (segment_type)
    UNION
    SELECT file_id, segment_type, 'missing_segment'
    FROM (SELECT file_id, unnest((SELECT list(segment_type) FROM expected)) AS segment_type FROM messages)
    ANTI JOIN segments USING (file_id, segment_type)
)
SELECT facility, segment_type, change, count(*) AS message_count,
       min(run_date) AS first_seen, max(run_date) AS last_seen
FROM changes JOIN messages USING (file_id)
WHERE change IS NOT NULL
GROUP BY ALL
