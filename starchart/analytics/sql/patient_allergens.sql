-- uses: joined_facts
SELECT DISTINCT patient_id, allergen_code
FROM joined_facts
WHERE patient_id <> 'UNKNOWN' AND allergen_code <> 'UNKNOWN'
