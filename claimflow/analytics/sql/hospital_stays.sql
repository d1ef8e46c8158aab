SELECT file_id AS stay_id, patient_id, facility, ward, event_time AS admitted_at,
       if(lead(event_type) OVER place = 'A03', lead(event_time) OVER place, NULL) AS discharged_at,
       (discharged_at::DATE - admitted_at::DATE)::INTEGER AS nights
FROM ${hl7_visits_load}
WHERE event_type IN ('A01', 'A03') AND facility IS NOT NULL AND event_time IS NOT NULL
WINDOW place AS (PARTITION BY patient_id, facility ORDER BY event_time, file_id)
QUALIFY event_type = 'A01'
