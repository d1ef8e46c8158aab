WITH moves AS (
    SELECT claim_id, claim_status AS from_status,
           lead(claim_status) OVER (PARTITION BY claim_id ORDER BY version_no) AS to_status,
           (epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6 AS duration
    FROM ${claim_version_history}
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT claim_id) AS claim_count,
       avg(duration) AS avg_days, max(duration) AS max_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share_of_from
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
