-- uses: joined_facts
SELECT
    source_allergy_id, recorded_date, year(recorded_date)::INTEGER AS recorded_year,
    patient_id, gender, city, state,
    CASE WHEN recorded_date >= birth_date THEN
        (strftime(recorded_date, '%Y%m%d')::INTEGER - strftime(birth_date, '%Y%m%d')::INTEGER) // 10000
    END AS age_years,
    allergen_code, allergen_display, category, allergy_type, reaction_code, reaction_display,
    severity, criticality
FROM joined_facts
