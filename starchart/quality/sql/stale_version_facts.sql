-- uses: current_patient_versions
SELECT
    source_allergy_id, closed.patient_key, patient_id, closed.effective_to AS closed_at,
    latest.patient_key AS current_key
FROM fact_allergy_event
JOIN dim_patient AS closed USING (patient_key)
LEFT JOIN current_patient_versions AS latest USING (patient_id)
WHERE NOT closed.is_current
