-- Run 0 stands for the tables as they start.
WITH landed AS MATERIALIZED (
    SELECT *, 1 + (ingest_date > DATE '2026-01-01')::INTEGER + (ingest_date > DATE '2026-01-03')::INTEGER AS run_no
    FROM ${delivered_claims}
),
wrote AS MATERIALIZED (
    SELECT *, 0 AS run_no FROM ${bronze_to_silver}
    UNION ALL BY NAME (WITH bronze AS (FROM landed WHERE run_no = 1) SELECT *, 1 AS run_no FROM ${widened_rows})
    UNION ALL BY NAME (WITH bronze AS (FROM landed WHERE run_no = 2) SELECT *, 2 AS run_no FROM ${widened_rows})
    UNION ALL BY NAME (WITH bronze AS (FROM landed WHERE run_no = 3) SELECT *, 3 AS run_no FROM ${widened_rows})
),
runs AS (
    (WITH this_run AS (SELECT 0 AS run_no) SELECT * FROM ${catchup_figures})
    UNION ALL (WITH this_run AS (SELECT 1 AS run_no) SELECT * FROM ${catchup_figures})
    UNION ALL (WITH this_run AS (SELECT 2 AS run_no) SELECT * FROM ${catchup_figures})
    UNION ALL (WITH this_run AS (SELECT 3 AS run_no) SELECT * FROM ${catchup_figures})
)
SELECT run_no, landed_rows, bronze_score, silver_score, silver_score >= 90 AS gold_loaded,
       (sum(rejects) OVER so_far)::BIGINT AS rejected_rows, silver_rows, widened_rows,
       arg_max(silver_rows, run_no) FILTER (run_no = 0 OR silver_score >= 90) OVER so_far AS gold_claims,
       arg_max(billed, run_no) FILTER (run_no = 0 OR silver_score >= 90) OVER so_far AS gold_billed
FROM runs
WINDOW so_far AS (ORDER BY run_no)
QUALIFY run_no > 0
