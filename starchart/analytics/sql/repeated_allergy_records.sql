-- uses: joined_facts
SELECT
    patient_id, allergen_code, count(*) AS records,
    first(source_allergy_id ORDER BY recorded_date DESC NULLS LAST, source_allergy_id) AS keep_id,
    min(recorded_date) AS first_recorded,
    max(recorded_date) AS last_recorded,
    count(DISTINCT lower(criticality)) FILTER (lower(criticality) IN ('high', 'low')) = 2
        AS criticality_conflict
FROM joined_facts
WHERE patient_id <> 'UNKNOWN' AND allergen_code <> 'UNKNOWN'
GROUP BY patient_id, allergen_code
HAVING records > 1
