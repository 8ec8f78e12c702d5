-- uses: joined_facts, current_patient_versions
SELECT
    patient_id, patient.full_name, patient.state,
    count(allergy_event_key) AS allergies,
    count(DISTINCT allergen_code) FILTER (allergen_code <> 'UNKNOWN') AS allergens,
    count(*) FILTER (lower(criticality) = 'high') AS high_criticality,
    max(severity) FILTER (severity IN ('mild', 'moderate', 'severe')) AS worst_severity,
    min(recorded_date) AS first_recorded,
    max(recorded_date) AS last_recorded
FROM current_patient_versions AS patient LEFT JOIN joined_facts USING (patient_id)
WHERE patient_id <> 'UNKNOWN'
GROUP BY ALL
