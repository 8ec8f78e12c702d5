-- uses: joined_facts
SELECT category, severity, criticality, count(*) AS facts, count(DISTINCT known_id) AS patients
FROM (
    SELECT
        coalesce(COLUMNS(['category', 'severity', 'criticality']), 'unknown'),
        nullif(patient_id, 'UNKNOWN') AS known_id
    FROM joined_facts
)
GROUP BY CUBE (category, severity, criticality)
HAVING facts > 0
