WITH monthly AS (
    SELECT diagnosis_code, date_trunc('month', service_date)::DATE AS month,
           count(*) AS claims, sum(billed_amount) AS billed
    FROM ${bronze_to_silver}
    GROUP BY ALL
),
compared AS (
    SELECT diagnosis_code, this.month, other.claims, other.billed, datediff('month', other.month, this.month) AS ago
    FROM monthly AS this JOIN monthly AS other USING (diagnosis_code)
)
SELECT diagnosis_code, month, max(claims) FILTER (ago = 0) AS claim_count,
       coalesce(max(claims) FILTER (ago = 1), 0) AS previous_month_count,
       coalesce(max(claims) FILTER (ago = 12), 0) AS previous_year_count,
       claim_count / nullif(previous_month_count, 0) AS month_ratio,
       claim_count / nullif(previous_year_count, 0) AS year_ratio,
       sum(claims) FILTER (ago BETWEEN 0 AND 2) / 3 AS avg_3_months,
       sum(billed) FILTER (ago >= 0 AND ago < month(month)) AS ytd_billed
FROM compared
GROUP BY diagnosis_code, month
