-- The figures of the run `this_run`, from the claims that all runs `landed` and the silver rows that they `wrote`.
WITH bronze AS (SELECT landed.* FROM landed JOIN this_run USING (run_no)),
silver AS (
    SELECT wrote.* FROM wrote JOIN this_run ON wrote.run_no <= this_run.run_no
    QUALIFY wrote.run_no = max(wrote.run_no) OVER (PARTITION BY claim_id)
),
volume AS (SELECT count(*) BETWEEN 1000 AND 10000000 AS is_usual FROM wrote JOIN this_run USING (run_no))
SELECT run_no,
       (SELECT count(*) FROM bronze) AS landed_rows,
       (SELECT 100 * count(*) FILTER (success) / count(*) FROM ${bronze_results}) AS bronze_score,
       (SELECT 100 * count(*) FILTER (if(rule = 'row_count', is_usual, success)) / count(*)
        FROM ${silver_results}, volume) AS silver_score,
       (SELECT count(*) FILTER (NOT valid) FROM ${typed_rows}) AS rejects,
       (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(*) FILTER (prior_auth_id IS NOT NULL OR copay_amount IS NOT NULL) FROM silver) AS widened_rows,
       (SELECT coalesce(sum(billed_amount), 0) FROM silver) AS billed
FROM this_run
