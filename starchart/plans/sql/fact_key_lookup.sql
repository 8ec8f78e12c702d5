-- uses: current_patient_versions
SELECT
    allergy_id,
    coalesce(
        p.patient_key, (SELECT patient_key FROM current_patient_versions WHERE patient_id = 'UNKNOWN')
    ) AS patient_key,
    p.patient_key IS NOT NULL AS patient_found,
    allergen_key, reaction_key, severity_key
FROM stg_allergy AS s
LEFT JOIN current_patient_versions AS p USING (patient_id)
LEFT JOIN dim_allergen AS a
    ON (a.allergen_code, a.category, a.allergy_type) = (
        ifnull(s.allergen_code, 'UNKNOWN'),
        ifnull(s.category, 'unknown'),
        ifnull(s.allergy_type, 'unknown')
    )
LEFT JOIN dim_reaction AS r ON r.reaction_code = ifnull(s.reaction_code, 'UNKNOWN')
LEFT JOIN dim_severity AS v
    ON (v.severity, v.criticality) = (ifnull(s.severity, 'unknown'), ifnull(s.criticality, 'unknown'))
