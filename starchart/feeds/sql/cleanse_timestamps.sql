-- uses: usable_allergies
SELECT
    source_file, source_line, recorded_text, recorded_date,
    CASE
        WHEN recorded_text IS NULL THEN 'missing' WHEN recorded_date IS NULL THEN 'invalid' ELSE 'ok'
    END AS status
FROM usable_allergies
WHERE verdict = 'accepted'
