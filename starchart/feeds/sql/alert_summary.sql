-- uses: rejected_lines, stage_warnings
SELECT
    delivered_at,
    count(*) FILTER (is_critical) AS critical,
    count(*) FILTER (NOT is_critical) AS non_critical
FROM (
    SELECT rejected_at AS delivered_at, true AS is_critical FROM rejected_lines
    UNION ALL
    SELECT delivered_at, false FROM stage_warnings
)
GROUP BY delivered_at
