WITH bronze AS (SELECT * FROM raw_claims)
SELECT DISTINCT claim_id, service_date, patient_id, facility, event_time AS admitted_at,
       (service_date - event_time::DATE)::INTEGER AS days_after
FROM ${typed_rows} JOIN ${message_events} USING (patient_id)
WHERE valid AND event_type = 'A01' AND facility = provider_npi AND patient_id <> 'PAT00000000'
  AND days_after BETWEEN 0 AND 7
