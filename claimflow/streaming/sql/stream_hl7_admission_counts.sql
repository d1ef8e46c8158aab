WITH counted AS (
    SELECT DISTINCT facility, control_id, patient_id, event_type, event_time
    FROM ${message_events}
    WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT facility, event_time::DATE AS event_date, count(*) FILTER (event_type = 'A01') AS admissions,
       count(*) FILTER (event_type = 'A03') AS discharges,
       count(*) FILTER (coalesce(event_type, '') NOT IN ('A01', 'A03')) AS other_events,
       max(event_time) AS last_event_time
FROM counted
GROUP BY ALL
