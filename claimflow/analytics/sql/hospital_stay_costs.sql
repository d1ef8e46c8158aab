SELECT stay_id, stays.patient_id, facility, nights, count(claim_id) AS claim_count,
       count(*) FILTER (provider_npi = facility) AS facility_claims, coalesce(sum(billed_amount), 0) AS total_billed,
       coalesce(sum(approved_amount), 0) AS total_approved
FROM ${hospital_stays} AS stays
LEFT JOIN ${bronze_to_silver} AS claims
    ON claims.patient_id = stays.patient_id AND service_date BETWEEN admitted_at::DATE AND discharged_at::DATE
WHERE discharged_at IS NOT NULL
GROUP BY ALL
