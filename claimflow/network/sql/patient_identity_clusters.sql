WITH RECURSIVE people AS (
    SELECT patient_id, birth_date, nullif(lower(trim(family_name, ' ')), '') AS family,
           nullif(lower(trim(given_name, ' ')), '') AS given,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits
    FROM ${fhir_patients_load}
),
links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM people AS a JOIN people AS b USING (birth_date)
    WHERE (a.family = b.family AND a.given = b.given) OR a.digits = b.digits
),
reached AS (
    SELECT patient_id, patient_id AS one FROM people
    UNION
    SELECT patient_id, other FROM reached JOIN links USING (one)
)
SELECT patient_id, min(one) AS person_id, count(*) AS id_count FROM reached GROUP BY patient_id
