SELECT
    source_allergy_id, source_file, loaded_at,
    row_number() OVER (ORDER BY source_allergy_id) AS list_no,
    count(*) OVER () AS total
FROM fact_allergy_event
WHERE patient_key IN (SELECT patient_key FROM dim_patient WHERE patient_id = 'UNKNOWN')
