SELECT layer, max(evaluated) FILTER (rule = 'row_count') AS row_count, count(*)::INTEGER AS rules,
       (count(*) FILTER (success))::INTEGER AS passed, 100 * passed / rules AS score,
       coalesce(string_agg(rule, ',' ORDER BY rule) FILTER (NOT success), '') AS failed_rules,
       layer = 'silver' AND score < 90 AS blocks_gold
FROM (SELECT * FROM ${dq_bronze_suite} UNION ALL SELECT * FROM ${dq_silver_suite})
GROUP BY layer
