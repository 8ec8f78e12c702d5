WITH marked AS (
    SELECT
        source_allergy_id,
        count(source_allergy_id) OVER (PARTITION BY source_allergy_id) > 1 AS is_repeated,
        EXISTS (
            SELECT 1 FROM draft_dim_patient AS d
            WHERE d.patient_key = draft_fact.patient_key AND NOT d.is_current
        ) AS is_stale
    FROM draft_fact
), figures AS (
    SELECT
        count(*) AS all_rows,
        count(DISTINCT source_allergy_id) FILTER (is_repeated) AS duplicate_ids,
        count(*) FILTER (is_stale) AS stale_facts,
        count(*) FILTER (NOT is_stale AND NOT is_repeated) AS sound_rows
    FROM marked
)
SELECT
    'draft' AS candidate, all_rows AS candidate_rows, duplicate_ids, stale_facts,
    all_rows = sound_rows AS published,
    if(published, all_rows, (SELECT count(*) FROM fact_allergy_event)) AS visible_rows
FROM figures
UNION ALL
SELECT 'screened', sound_rows, 0, 0, true, sound_rows FROM figures
