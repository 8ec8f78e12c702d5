WITH keys(table_name, key_kind, key_values) AS (
    VALUES
        ('stg_patient', 'primary', ARRAY(SELECT [patient_id] FROM stg_patient)),
        ('stg_allergy', 'primary', ARRAY(SELECT [allergy_id] FROM stg_allergy)),
        ('draft_dim_patient', 'primary', ARRAY(SELECT [patient_key::VARCHAR] FROM draft_dim_patient)),
        ('dim_allergen', 'primary', ARRAY(SELECT [allergen_key::VARCHAR] FROM dim_allergen)),
        ('dim_reaction', 'primary', ARRAY(SELECT [reaction_key::VARCHAR] FROM dim_reaction)),
        ('dim_severity', 'primary', ARRAY(SELECT [severity_key::VARCHAR] FROM dim_severity)),
        ('draft_fact', 'primary', ARRAY(SELECT [allergy_event_key::VARCHAR] FROM draft_fact)),
        ('dim_allergen', 'natural',
            ARRAY(SELECT [allergen_code, category, allergy_type] FROM dim_allergen)),
        ('dim_reaction', 'natural', ARRAY(SELECT [reaction_code] FROM dim_reaction)),
        ('dim_severity', 'natural', ARRAY(SELECT [severity, criticality] FROM dim_severity)),
        ('draft_fact', 'natural', ARRAY(SELECT [source_allergy_id] FROM draft_fact))
), counted AS (
    SELECT table_name, key_kind, count(*) AS copies
    FROM (SELECT table_name, key_kind, unnest(key_values) AS parts FROM keys)
    WHERE list_count(parts) = len(parts)
    GROUP BY table_name, key_kind, parts
)
SELECT
    table_name, key_kind,
    coalesce(sum(copies), 0)::BIGINT AS checked_rows,
    count(*) FILTER (copies > 1) AS repeated_keys,
    checked_rows - count(copies) AS surplus_rows,
    repeated_keys = 0 AS passed
FROM (SELECT table_name, key_kind FROM keys) LEFT JOIN counted USING (table_name, key_kind)
GROUP BY table_name, key_kind
