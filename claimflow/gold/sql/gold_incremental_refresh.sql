WITH silver AS ${bronze_to_silver_merge},
delivered AS ${delivered_batch},
touched AS (
    SELECT service_date FROM delivered
    UNION
    SELECT service_date FROM ${bronze_to_silver} WHERE claim_id IN (SELECT claim_id FROM delivered)
)
SELECT *, service_month IN (SELECT date_trunc('month', service_date)::DATE FROM touched) AS refreshed
FROM ${summary_rows}
