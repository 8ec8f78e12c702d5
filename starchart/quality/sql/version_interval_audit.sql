WITH spans AS (
    SELECT
        patient_id, effective_from AS starts, coalesce(effective_to, 'infinity') AS ends,
        count(*) FILTER (is_current IS DISTINCT FROM (effective_to IS NULL)) AS misflagged
    FROM draft_dim_patient
    WHERE patient_id IS NOT NULL AND effective_from IS NOT NULL
    GROUP BY ALL
), chained AS (
    SELECT *, lead(starts) OVER (PARTITION BY patient_id ORDER BY starts, ends) AS next_start
    FROM spans
)
SELECT
    patient_id,
    count(*) AS intervals,
    count(*) FILTER (ends < starts) AS reversed_intervals,
    count(*) FILTER (ends < next_start) AS gap_count,
    count(*) FILTER (ends > next_start) AS overlap_count,
    sum(misflagged)::BIGINT AS bad_flags
FROM chained
GROUP BY patient_id
HAVING greatest(reversed_intervals, gap_count, overlap_count, bad_flags) > 0
