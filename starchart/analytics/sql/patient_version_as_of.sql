-- uses: joined_facts
SELECT
    source_allergy_id, fact.patient_id,
    CASE
        WHEN coalesce(fact.patient_id, 'UNKNOWN') = 'UNKNOWN' THEN 'no_patient'
        WHEN recorded_date IS NULL THEN 'no_time'
        WHEN valid.patient_key IS NULL THEN 'no_version'
        ELSE 'matched'
    END AS status,
    valid.patient_key AS as_of_key, valid.city, valid.state, valid.postal_code
FROM joined_facts AS fact
LEFT JOIN dim_patient AS valid
    ON valid.patient_id = nullif(fact.patient_id, 'UNKNOWN')
    AND valid.effective_from <= recorded_date
    AND coalesce(valid.effective_to, 'infinity') > recorded_date
QUALIFY row_number() OVER (
    PARTITION BY allergy_event_key ORDER BY valid.effective_from DESC, valid.patient_key DESC
) = 1
