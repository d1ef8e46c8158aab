SELECT patient_id, file_id, event_time, pid[5][1] AS family_name, pid[5][2] AS given_name,
       CASE WHEN regexp_full_match(pid[7][1], '\d{8}') THEN try_strptime(pid[7][1], '%Y%m%d')::DATE END AS birth_date,
       pid[8][1] AS sex, pid[11][1] AS city, pid[11][3] AS state, pid[11][5] AS country,
       count(*) OVER (PARTITION BY patient_id) AS message_count
FROM ${kept_messages}
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_time DESC NULLS LAST, file_id DESC) = 1
