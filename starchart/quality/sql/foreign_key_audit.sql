WITH dangling(column_name, missing_key, source_allergy_id) AS (
    SELECT 'patient_key', patient_key, source_allergy_id
    FROM draft_fact ANTI JOIN draft_dim_patient USING (patient_key)
    UNION ALL
    SELECT 'allergen_key', allergen_key, source_allergy_id
    FROM draft_fact ANTI JOIN dim_allergen USING (allergen_key)
    UNION ALL
    SELECT 'reaction_key', reaction_key, source_allergy_id
    FROM draft_fact ANTI JOIN dim_reaction USING (reaction_key)
    UNION ALL
    SELECT 'severity_key', severity_key, source_allergy_id
    FROM draft_fact ANTI JOIN dim_severity USING (severity_key)
)
SELECT column_name, missing_key, count(*) AS facts, min(source_allergy_id) AS first_allergy_id
FROM dangling
WHERE missing_key IS NOT NULL
GROUP BY ALL
