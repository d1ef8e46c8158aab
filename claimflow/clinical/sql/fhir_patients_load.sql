WITH exports AS (
    SELECT id AS patient_id, name[1].family AS family_name, name[1].given[1] AS given_name, lower(gender) AS gender,
           CASE WHEN regexp_full_match(birthdate, '\d{4}-\d\d-\d\d') AND birthdate >= '0001'
                THEN try_cast(birthdate AS DATE) END AS birth_date,
           address[1].city AS city, address[1].state AS state, address[1].country AS country,
           list_filter(telecom, lambda contact: contact.system = 'phone')[1].value AS phone, run_date
    FROM fhir_patients
    WHERE id IS NOT NULL
)
SELECT * FROM exports
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY run_date DESC, family_name NULLS FIRST, given_name NULLS FIRST, gender NULLS FIRST, birth_date NULLS FIRST,
             city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, phone NULLS FIRST
) = 1
