-- uses: stage_allergies
SELECT
    later.allergy_id, later.delivered_at,
    if(earlier.allergy_id IS NULL, 'new', 'changed') AS change_kind,
    CASE WHEN earlier.allergy_id IS NOT NULL THEN concat_ws(
        ',',
        if(later.patient_id IS DISTINCT FROM earlier.patient_id, 'patient_id', NULL),
        if(later.allergy_type IS DISTINCT FROM earlier.allergy_type, 'allergy_type', NULL),
        if(later.category IS DISTINCT FROM earlier.category, 'category', NULL),
        if(later.criticality IS DISTINCT FROM earlier.criticality, 'criticality', NULL),
        if(later.allergen_system IS DISTINCT FROM earlier.allergen_system, 'allergen_system', NULL),
        if(later.allergen_code IS DISTINCT FROM earlier.allergen_code, 'allergen_code', NULL),
        if(later.allergen_display IS DISTINCT FROM earlier.allergen_display, 'allergen_display', NULL),
        if(later.reaction_code IS DISTINCT FROM earlier.reaction_code, 'reaction_code', NULL),
        if(later.reaction_display IS DISTINCT FROM earlier.reaction_display, 'reaction_display', NULL),
        if(later.severity IS DISTINCT FROM earlier.severity, 'severity', NULL),
        if(later.recorded_date IS DISTINCT FROM earlier.recorded_date, 'recorded_date', NULL)
    ) END AS changed_fields,
    later.source_file, later.source_line
FROM stage_allergies AS later
ASOF LEFT JOIN stage_allergies AS earlier
    ON later.allergy_id = earlier.allergy_id AND later.delivered_at > earlier.delivered_at
WHERE changed_fields IS DISTINCT FROM ''
