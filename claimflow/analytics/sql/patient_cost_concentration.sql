WITH costs AS (
    SELECT service_year, sum(billed_amount) AS cost
    FROM ${bronze_to_silver}
    WHERE patient_id IS NOT NULL
    GROUP BY service_year, patient_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY service_year ORDER BY cost DESC) AS place,
           count(*) OVER (PARTITION BY service_year) AS n, sum(cost) OVER (PARTITION BY service_year) AS all_costs
    FROM costs
)
SELECT service_year, top_pct, count(*) AS patients, sum(cost) AS total_billed, min(cost) AS min_cost,
       sum(cost) / any_value(all_costs) AS cost_share
FROM (SELECT *, unnest([1, 5, 10, 20, 50]) AS top_pct FROM ranked)
WHERE place <= ceil(n * top_pct / 100)
GROUP BY ALL
