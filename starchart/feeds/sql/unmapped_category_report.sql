-- uses: usable_allergies
SELECT source_file, source_line, delivered_at, allergy_id, raw_category
FROM usable_allergies
WHERE verdict = 'accepted' AND raw_category IS NOT NULL AND category IS NULL
