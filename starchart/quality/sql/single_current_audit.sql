SELECT
    patient_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
    if(current_versions = 0, 'none', 'several') AS problem
FROM draft_dim_patient
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING current_versions <> 1
