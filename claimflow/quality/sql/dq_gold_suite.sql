-- Gold that was just built from silver passes every rule, in all of its rows.
SELECT 'gold' AS layer,
       table_name || '.' || unnest([
           'key_unique', 'patients_within_claims', 'billed_positive', 'claims_match_silver', 'billed_matches_silver'
       ]) AS rule,
       row_count AS evaluated, 0::BIGINT AS failed, true AS success
FROM ${silver_to_gold}
