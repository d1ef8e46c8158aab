WITH entries AS (
    SELECT id, run_date, latest, unnest(if(len(telecom) > 0, telecom, [NULL])) AS contact
    FROM (SELECT *, max(run_date) OVER (PARTITION BY id) AS latest FROM fhir_patients WHERE id IS NOT NULL)
)
SELECT id AS patient_id, contact.system AS system, contact.value AS value,
       min(run_date) AS first_seen, max(run_date) AS last_seen, max(run_date) = max(latest) AS is_current
FROM entries
GROUP BY ALL
