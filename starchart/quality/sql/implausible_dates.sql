SELECT
    source_allergy_id, 'before_birth' AS problem, recorded_date,
    (birth_date - recorded_date::DATE)::INTEGER AS days_off
FROM fact_allergy_event JOIN dim_patient USING (patient_key)
WHERE recorded_date::DATE < birth_date
UNION ALL
SELECT source_allergy_id, 'after_load', recorded_date, (recorded_date::DATE - loaded_at::DATE)::INTEGER
FROM fact_allergy_event
WHERE recorded_date > loaded_at
