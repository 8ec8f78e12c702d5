-- uses: usable_allergies
SELECT raw_category, category, count(*) AS records
FROM usable_allergies
WHERE verdict = 'accepted'
GROUP BY ALL
