WITH figures AS (
    SELECT providers.*, count(claim_id) AS claim_count, sum(is_denied) / count(claim_id) AS denial_share
    FROM providers LEFT JOIN ${bronze_to_silver} USING (provider_npi)
    GROUP BY ALL
)
SELECT *, count(*) OVER peers AS peer_count, rank() OVER (peers ORDER BY claim_count DESC) AS volume_rank,
       if(claim_count > 0, rank() OVER (peers ORDER BY denial_share NULLS LAST), NULL) AS denial_rank,
       claim_count / nullif(sum(claim_count) OVER peers, 0) AS market_share
FROM figures
WINDOW peers AS (PARTITION BY specialty, state)
