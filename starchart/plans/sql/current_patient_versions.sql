SELECT * FROM dim_patient
WHERE is_current
QUALIFY patient_key = max(patient_key) OVER (PARTITION BY patient_id)
