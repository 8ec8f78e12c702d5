-- uses: judged_lines
WITH latest AS (
    SELECT record_id, ws, doc -> '$.reaction[*]' AS entries
    FROM judged_lines
    WHERE feed = 'allergy' AND verdict = 'accepted'
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY record_id)
), reactions AS (
    SELECT record_id, ws, generate_subscripts(entries, 1) AS reaction_no, unnest(entries) AS entry
    FROM latest
), manifestations AS (
    SELECT
        *,
        unnest([0]) AS keeps_a_row,
        generate_subscripts(entry -> '$.manifestation[*]', 1) AS manifestation_no,
        unnest(entry -> '$.manifestation[*]') AS manifestation
    FROM reactions
)
SELECT
    record_id AS allergy_id,
    reaction_no::INTEGER AS reaction_no,
    coalesce(manifestation_no, 0)::INTEGER AS manifestation_no,
    lower(nullif(trim(entry ->> '$.severity', ws), '')) AS severity,
    nullif(trim(manifestation ->> '$.coding[0].code', ws), '') AS reaction_code,
    nullif(trim(manifestation ->> '$.coding[0].display', ws), '') AS reaction_display
FROM manifestations
