-- uses: usable_allergies
SELECT * EXCLUDE (raw_category, recorded_text, verdict)
FROM usable_allergies
WHERE verdict = 'accepted'
