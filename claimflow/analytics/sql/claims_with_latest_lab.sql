SELECT claim_id, claims.patient_id, service_date, result_id, test_code, result_value, is_abnormal,
       (service_date - collected_at::DATE)::INTEGER AS days_before
FROM ${bronze_to_silver} AS claims
LEFT JOIN ${lab_results_load} AS labs
    ON labs.patient_id = claims.patient_id AND collected_at::DATE BETWEEN service_date - 90 AND service_date
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY collected_at DESC, result_id DESC) = 1
