-- uses: patient_allergens, current_patient_versions
WITH residents AS (
    SELECT patient_id, state, count(*) OVER (PARTITION BY state) AS state_patients
    FROM current_patient_versions
    WHERE patient_id <> 'UNKNOWN'
)
SELECT
    state,
    (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, allergen_code))::INTEGER AS place,
    allergen_code, count(*) AS patients, state_patients, count(*) / state_patients AS prevalence
FROM residents JOIN patient_allergens USING (patient_id)
GROUP BY state, allergen_code, state_patients
QUALIFY place <= 10
