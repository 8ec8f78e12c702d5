SELECT
    source_allergy_id, count(*) AS copies, count(DISTINCT fact) AS variants,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM draft_fact AS fact
WHERE source_allergy_id IS NOT NULL
GROUP BY source_allergy_id
HAVING copies > 1
