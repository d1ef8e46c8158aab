WITH totals AS (
    SELECT (year(birth_date) // 10 * 10)::INTEGER AS birth_decade, gender, state,
           count(*) AS claims, round(sum(billed_amount), 2) AS billed
    FROM ${bronze_to_silver} JOIN ${fhir_patients_load} USING (patient_id)
    GROUP BY patient_id, birth_date, gender, state
),
people AS (
    SELECT *, list_max(list_filter([1, 2, 5, 10, 20], lambda low: low <= claims)) AS claims_from,
           list_max(list_filter([0, 1000, 5000, 20000, 100000], lambda low: low <= billed)) AS billed_from
    FROM totals
),
banded AS (SELECT *, (claims_from, billed_from) AS bands FROM people),
five AS (SELECT *, count(*) OVER (PARTITION BY bands, birth_decade, gender, state) >= 11 AS has_5 FROM banded),
four AS (SELECT *, count(*) OVER (PARTITION BY has_5, bands, birth_decade, gender) >= 11 AS has_4 FROM five),
three AS (SELECT *, count(*) OVER (PARTITION BY has_4, bands, birth_decade) >= 11 AS has_3 FROM four),
two AS (SELECT *, count(*) OVER (PARTITION BY has_3, bands) >= 11 AS has_2 FROM three),
one AS (SELECT *, count(*) OVER (PARTITION BY has_2, claims_from) >= 11 AS has_1 FROM two)
SELECT if(has_1, claims_from, NULL) AS claims_from, if(has_2, billed_from, NULL) AS billed_from,
       if(has_3, birth_decade, NULL) AS birth_decade, if(has_4, gender, NULL) AS gender,
       if(has_5, state, NULL) AS state,
       has_1::INTEGER + has_2::INTEGER + has_3::INTEGER + has_4::INTEGER + has_5::INTEGER AS traits_shown
FROM one
