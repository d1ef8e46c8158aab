WITH bronze AS (SELECT * FROM raw_claims)
SELECT * FROM ${bronze_results}
