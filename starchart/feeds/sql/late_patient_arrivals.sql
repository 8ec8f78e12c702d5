-- uses: stage_patients, stage_allergies
WITH arrivals AS (
    SELECT patient_id, min(delivered_at) AS arrived_at FROM stage_patients GROUP BY patient_id
), early AS (
    SELECT *, EXISTS (
        SELECT 1 FROM stage_allergies AS again
        WHERE again.allergy_id = sent.allergy_id AND again.patient_id = sent.patient_id
            AND again.delivered_at >= arrived_at
    ) AS was_resent
    FROM stage_allergies AS sent LEFT JOIN arrivals USING (patient_id)
    WHERE patient_id IS NOT NULL AND (arrived_at IS NULL OR arrived_at > delivered_at)
)
SELECT
    patient_id, min(delivered_at) AS first_referenced, arrived_at,
    count(DISTINCT allergy_id) AS waiting,
    count(DISTINCT allergy_id) FILTER (was_resent) AS resent
FROM early
GROUP BY patient_id, arrived_at
