-- uses: judged_lines
WITH picked AS (
    SELECT
        *,
        nullif(trim(list_aggregate(doc ->> '$.name[0].given[*]', 'string_agg', ' '), ws), '') AS given,
        nullif(trim(doc ->> '$.name[0].family', ws), '') AS family_name,
        list_aggregate(doc ->> '$.address[0].line[*]', 'string_agg', ' ') AS street,
        list_filter(
            json_extract(doc, '$.telecom[*]'), lambda entry: (entry ->> '$.system') = 'phone'
        ) AS phones,
        nullif(trim(doc ->> '$.birthDate', ws), '') AS birth_text
    FROM judged_lines
    WHERE feed = 'patient' AND usable
)
SELECT
    record_id AS patient_id,
    nullif(concat_ws(' ', given, family_name), '') AS full_name,
    coalesce(lower(nullif(trim(doc ->> '$.gender', ws), '')), 'unknown') AS gender,
    CASE WHEN regexp_matches(birth_text, '^\d{4}-\d\d-\d\d') AND birth_text >= '0001'
        THEN try_cast(left(birth_text, 10) AS DATE) END AS birth_date,
    nullif(trim(street, ws), '') AS address_line,
    nullif(trim(doc ->> '$.address[0].city', ws), '') AS city,
    nullif(trim(doc ->> '$.address[0].state', ws), '') AS state,
    nullif(trim(doc ->> '$.address[0].postalCode', ws), '') AS postal_code,
    nullif(trim(doc ->> '$.address[0].country', ws), '') AS country,
    nullif(trim(phones[1] ->> '$.value', ws), '') AS phone,
    source_file, source_line, delivered_at, birth_text, verdict
FROM picked
