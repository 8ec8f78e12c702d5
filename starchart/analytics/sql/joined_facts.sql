SELECT * FROM fact_allergy_event
LEFT JOIN dim_patient USING (patient_key)
LEFT JOIN dim_allergen USING (allergen_key)
LEFT JOIN dim_reaction USING (reaction_key)
LEFT JOIN dim_severity USING (severity_key)
