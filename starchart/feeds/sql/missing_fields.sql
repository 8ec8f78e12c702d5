-- uses: usable_patients, usable_allergies
WITH watched AS (
    SELECT
        'patient' AS feed, source_file, source_line, delivered_at, verdict,
        'Patient ' || patient_id AS record_label,
        unnest([1, 2, 3, 4]) AS field_no,
        unnest(['postal_code', 'birth_date', 'city', 'phone']) AS field_name,
        unnest([postal_code, birth_date::VARCHAR, city, phone]) AS content
    FROM usable_patients
    UNION ALL
    SELECT
        'allergy', source_file, source_line, delivered_at, verdict,
        'Allergy ' || allergy_id,
        unnest([1, 2, 3, 4]),
        unnest(['category', 'recorded_date', 'criticality', 'allergen_code']),
        unnest([category, recorded_date::VARCHAR, criticality, allergen_code])
    FROM usable_allergies
)
SELECT *, field_name || ' is missing or invalid' AS message FROM watched WHERE content IS NULL
