SELECT * FROM (
    SELECT * FROM ${message_events}
    QUALIFY facility IS NULL OR control_id IS NULL OR file_id = min(file_id) OVER (PARTITION BY facility, control_id)
)
WHERE patient_id IS NOT NULL
