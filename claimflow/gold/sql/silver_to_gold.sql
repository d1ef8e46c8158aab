SELECT 'claims_summary' AS table_name, count(*) AS row_count, coalesce(sum(claim_count), 0)::BIGINT AS claim_count,
       coalesce(sum(total_billed), 0) AS total_billed
FROM ${gold_claims_summary}
UNION ALL
SELECT 'provider_scorecard', count(*), coalesce(sum(total_claims), 0)::BIGINT, coalesce(sum(total_billed), 0)
FROM ${gold_provider_scorecard}
UNION ALL
SELECT 'diagnosis_trends', count(*), coalesce(sum(claim_count), 0)::BIGINT, coalesce(sum(total_cost), 0)
FROM ${gold_diagnosis_trends}
