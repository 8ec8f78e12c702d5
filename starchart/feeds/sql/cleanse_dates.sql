-- uses: usable_patients
SELECT
    source_file, source_line, birth_text, birth_date,
    CASE
        WHEN birth_text IS NULL THEN 'missing'
        WHEN birth_date IS NULL THEN 'invalid'
        WHEN length(birth_text) > 10 THEN 'truncated'
        ELSE 'ok'
    END AS status
FROM usable_patients
WHERE verdict = 'accepted'
