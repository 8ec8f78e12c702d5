WITH kept AS (
    SELECT * FROM draft_fact
    WHERE source_allergy_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_allergy_id
        ORDER BY
            loaded_at DESC NULLS LAST, allergy_event_key DESC NULLS LAST,
            patient_key DESC NULLS LAST, allergen_key DESC NULLS LAST,
            reaction_key DESC NULLS LAST, severity_key DESC NULLS LAST,
            recorded_date DESC NULLS LAST, source_file DESC NULLS LAST
    ) = 1
), mended AS (
    SELECT
        *,
        coalesce(
            (
                SELECT max(latest.patient_key)
                FROM draft_dim_patient AS own JOIN draft_dim_patient AS latest USING (patient_id)
                WHERE own.patient_key = kept.patient_key AND latest.is_current
            ),
            (SELECT max(patient_key) FROM draft_dim_patient WHERE patient_id = 'UNKNOWN' AND is_current)
        ) AS patient,
        if(allergen_key IN (SELECT allergen_key FROM dim_allergen), allergen_key, (
            SELECT max(allergen_key) FROM dim_allergen
            WHERE (allergen_code, category, allergy_type) = ('UNKNOWN', 'unknown', 'unknown')
        )) AS allergen,
        if(reaction_key IN (SELECT reaction_key FROM dim_reaction), reaction_key, (
            SELECT max(reaction_key) FROM dim_reaction WHERE reaction_code = 'UNKNOWN'
        )) AS reaction,
        if(severity_key IN (SELECT severity_key FROM dim_severity), severity_key, (
            SELECT max(severity_key) FROM dim_severity
            WHERE (severity, criticality) = ('unknown', 'unknown')
        )) AS severity
    FROM kept
)
SELECT
    source_allergy_id, allergy_event_key, patient AS patient_key, allergen AS allergen_key,
    reaction AS reaction_key, severity AS severity_key, recorded_date, source_file, loaded_at,
    [patient, allergen, reaction, severity] IS DISTINCT FROM
        [mended.patient_key, mended.allergen_key, mended.reaction_key, mended.severity_key] AS rekeyed
FROM mended
