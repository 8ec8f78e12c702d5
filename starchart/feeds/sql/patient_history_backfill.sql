-- uses: stage_patients
WITH openings AS (
    SELECT *, [
        full_name, gender, birth_date::VARCHAR, address_line, city, state, postal_code, country, phone
    ] AS attributes
    FROM stage_patients
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY patient_id ORDER BY delivered_at)
)
SELECT
    patient_id, (row_number() OVER timeline)::INTEGER AS version_no,
    full_name, gender, birth_date, address_line, city, state, postal_code, country, phone,
    delivered_at AS effective_from,
    lead(delivered_at) OVER timeline AS effective_to,
    effective_to IS NULL AS is_current
FROM openings
WINDOW timeline AS (PARTITION BY patient_id ORDER BY delivered_at)
