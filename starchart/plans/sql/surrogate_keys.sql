SELECT source_allergy_id, allergy_event_key, false AS is_new FROM fact_allergy_event
UNION ALL
SELECT
    allergy_id,
    (SELECT coalesce(max(allergy_event_key), 0) FROM fact_allergy_event)
        + row_number() OVER (ORDER BY allergy_id),
    true
FROM stg_allergy ANTI JOIN fact_allergy_event ON allergy_id = source_allergy_id
