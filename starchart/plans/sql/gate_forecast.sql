WITH doomed AS (
    SELECT
        patient_key, patient_id,
        CASE WHEN is_current AND s.patient_id IS NOT NULL THEN concat_ws(
            ',',
            if(s.full_name IS DISTINCT FROM d.full_name, 'full_name', NULL),
            if(s.gender IS DISTINCT FROM d.gender, 'gender', NULL),
            if(s.birth_date IS DISTINCT FROM d.birth_date, 'birth_date', NULL),
            if(s.address_line IS DISTINCT FROM d.address_line, 'address_line', NULL),
            if(s.city IS DISTINCT FROM d.city, 'city', NULL),
            if(s.state IS DISTINCT FROM d.state, 'state', NULL),
            if(s.postal_code IS DISTINCT FROM d.postal_code, 'postal_code', NULL),
            if(s.country IS DISTINCT FROM d.country, 'country', NULL),
            if(s.phone IS DISTINCT FROM d.phone, 'phone', NULL)
        ) END AS changed_fields
    FROM dim_patient AS d
    LEFT JOIN stg_patient AS s USING (patient_id)
    WHERE NOT is_current OR changed_fields <> ''
), present AS (
    SELECT patient_id FROM dim_patient WHERE is_current UNION SELECT patient_id FROM stg_patient
), stranded AS (
    SELECT allergy_id AS source_allergy_id, source_file AS sent_file
    FROM stg_allergy ANTI JOIN present USING (patient_id)
    WHERE 'UNKNOWN' IN (SELECT patient_id FROM dim_patient EXCEPT FROM present)
)
SELECT
    'stale' AS finding, source_allergy_id, source_file, patient_id, changed_fields,
    source_allergy_id NOT IN (SELECT allergy_id FROM stg_allergy) AS blocks_gate
FROM fact_allergy_event
JOIN doomed USING (patient_key)
ANTI JOIN stranded USING (source_allergy_id)
UNION ALL
SELECT
    'stale', source_allergy_id, if(allergy_event_key IS NULL, sent_file, source_file), 'UNKNOWN',
    NULL, true
FROM stranded LEFT JOIN fact_allergy_event USING (source_allergy_id)
UNION ALL
SELECT 'duplicate', source_allergy_id, NULL, NULL, NULL, true
FROM fact_allergy_event
GROUP BY source_allergy_id
HAVING count(*) > 1
