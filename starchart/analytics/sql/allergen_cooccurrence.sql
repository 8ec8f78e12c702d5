-- uses: patient_allergens
WITH held AS (SELECT *, count(*) OVER (PARTITION BY allergen_code) AS reach FROM patient_allergens)
SELECT
    a.allergen_code AS code_a, b.allergen_code AS code_b, count(*) AS both_patients,
    a.reach AS patients_a, b.reach AS patients_b,
    count(*) * (SELECT count(DISTINCT patient_id) FROM held) / (a.reach * b.reach) AS lift
FROM held AS a JOIN held AS b ON a.patient_id = b.patient_id AND a.allergen_code < b.allergen_code
GROUP BY code_a, code_b, patients_a, patients_b
HAVING both_patients > 1
