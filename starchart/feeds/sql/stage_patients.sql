-- uses: usable_patients
SELECT * EXCLUDE (birth_text, verdict) FROM usable_patients WHERE verdict = 'accepted'
