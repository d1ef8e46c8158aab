SELECT result_id, patient_id, test_code, collected_at, result_value,
       lag(result_id) OVER series AS previous_result_id, lag(result_value) OVER series AS previous_value,
       datediff('second', lag(collected_at) OVER series, collected_at) / 86400 AS days_apart
FROM ${lab_results_load}
WHERE patient_id IS NOT NULL AND test_code IS NOT NULL AND unit IS NOT NULL
  AND collected_at IS NOT NULL AND result_value IS NOT NULL
WINDOW series AS (PARTITION BY patient_id, test_code, unit ORDER BY collected_at, result_id)
QUALIFY days_apart <= 90 AND ref_low < ref_high AND abs(result_value - previous_value) > 0.75 * (ref_high - ref_low)
