-- uses: current_patient_versions
WITH compared AS (
    SELECT patient_id, patient_key, s.patient_id IS NOT NULL AS is_staged, concat_ws(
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
    ) AS differences
    FROM stg_patient AS s FULL JOIN current_patient_versions AS d USING (patient_id)
)
SELECT
    patient_id,
    CASE
        WHEN patient_key IS NULL THEN 'new'
        WHEN NOT is_staged THEN 'absent'
        WHEN differences <> '' THEN 'changed'
        ELSE 'unchanged'
    END AS status,
    if(status = 'changed', differences, NULL) AS changed_fields,
    patient_key
FROM compared
