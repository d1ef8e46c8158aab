WITH registered AS (SELECT patient_id, gender, state, true AS found FROM ${fhir_patients_load}),
claimed AS (
    SELECT patient_id, count(*) AS claims, sum(billed_amount) AS billed, max(service_date) AS last_service_date,
           first(insurance_plan ORDER BY service_date DESC, claim_id DESC) AS latest_plan
    FROM ${bronze_to_silver}
    GROUP BY patient_id
),
visited AS (
    SELECT patient_id, count(*) FILTER (event_type = 'A01') AS admitted,
           max(event_time) FILTER (event_type = 'A01') AS last_admitted_at
    FROM ${hl7_visits_load}
    GROUP BY patient_id
),
tested AS (
    SELECT patient_id, count(*) AS results, count(*) FILTER (is_abnormal) AS abnormal
    FROM ${lab_results_load}
    GROUP BY 1
)
SELECT patient_id, coalesce(found, false) AS is_registered, gender, state, coalesce(claims, 0) AS claim_count,
       coalesce(billed, 0) AS total_billed, last_service_date, latest_plan, coalesce(admitted, 0) AS admissions,
       last_admitted_at, coalesce(results, 0) AS lab_results, coalesce(abnormal, 0) AS abnormal_results
FROM registered
FULL JOIN claimed USING (patient_id)
FULL JOIN visited USING (patient_id)
FULL JOIN tested USING (patient_id)
WHERE patient_id IS NOT NULL
