-- uses: stale_version_facts
SELECT fact.* REPLACE (coalesce(current_key, fact.patient_key) AS patient_key)
FROM fact_allergy_event AS fact LEFT JOIN stale_version_facts USING (source_allergy_id)
