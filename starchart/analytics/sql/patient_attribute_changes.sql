WITH attributes AS (
    FROM (
        SELECT patient_id, effective_from AS changed_at, COLUMNS([
            'full_name', 'gender', 'birth_date', 'address_line', 'city', 'state', 'postal_code',
            'country', 'phone'
        ])::VARCHAR
        FROM dim_patient
    ) UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (COLUMNS(* EXCLUDE (patient_id, changed_at))))
)
SELECT
    patient_id, changed_at, field_name, lag(new_value) OVER timeline AS old_value, new_value,
    changed_at > min(changed_at) OVER (PARTITION BY patient_id, field_name, new_value) AS reverted
FROM attributes
WINDOW timeline AS (PARTITION BY patient_id, field_name ORDER BY changed_at)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
