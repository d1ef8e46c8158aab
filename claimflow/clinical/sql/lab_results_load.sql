WITH files AS (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines FROM lab_files),
numbered AS (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files),
records AS (
    SELECT file_id, line_no,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
           ) AS f
    FROM numbered
    WHERE line_no > 1 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){9}')
)
SELECT f[1] AS result_id, f[2] AS patient_id, trim(upper(f[3]), ' ') AS test_code,
       CASE WHEN regexp_full_match(f[4], ${decimal_pattern}) AND isfinite(try_cast(f[4] AS DOUBLE))
            THEN try_cast(f[4] AS DOUBLE) END AS result_value,
       f[5] AS unit,
       CASE WHEN regexp_full_match(f[6], ${decimal_pattern}) AND isfinite(try_cast(f[6] AS DOUBLE))
            THEN try_cast(f[6] AS DOUBLE) END AS ref_low,
       CASE WHEN regexp_full_match(f[7], ${decimal_pattern}) AND isfinite(try_cast(f[7] AS DOUBLE))
            THEN try_cast(f[7] AS DOUBLE) END AS ref_high,
       CASE WHEN regexp_full_match(f[8], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(f[8], '%Y-%m-%dT%H:%M:%S') END AS collected_at,
       f[9] AS comment,
       coalesce(result_value < ref_low OR result_value > ref_high, false) AS is_abnormal,
       file_id
FROM records
WHERE f[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_id DESC, line_no DESC) = 1
