-- uses: usable_patients, usable_allergies
WITH flat AS (
    SELECT 'patient' AS feed, delivered_at, patient_id AS record_id, source_file, source_line, verdict, [
        full_name, gender, birth_date::VARCHAR, address_line, city, state, postal_code, country, phone
    ] AS content
    FROM usable_patients
    UNION ALL
    SELECT 'allergy', delivered_at, allergy_id, source_file, source_line, verdict, [
        patient_id, allergy_type, category, criticality, allergen_system, allergen_code,
        allergen_display, reaction_code, reaction_display, severity, recorded_date::VARCHAR
    ]
    FROM usable_allergies
)
SELECT
    feed, delivered_at, record_id, count(*) AS copies,
    kept.source_file AS kept_file, kept.source_line AS kept_line,
    count(*) FILTER (kept.content IS DISTINCT FROM other.content) AS conflicting
FROM flat AS kept JOIN flat AS other USING (feed, delivered_at, record_id)
WHERE kept.verdict = 'accepted'
GROUP BY ALL
HAVING copies > 1
