-- uses: alert_summary
WITH entries AS (
    SELECT
        delivered_at, 0 AS level_no, 'summary' AS level,
        format('{} critical record(s) rejected, {} non-critical warning(s)', critical, non_critical)
            AS message
    FROM alert_summary
    UNION ALL BY NAME
    SELECT
        rejected_at AS delivered_at, 1 AS level_no, 'critical' AS level, feed, source_file,
        source_line, format('{} line {}: {}', source_file, source_line, reason) AS message,
        left(raw_line, 200) AS excerpt
    FROM rejected_lines
    UNION ALL BY NAME
    SELECT
        delivered_at, 2 AS level_no, 'non-critical' AS level, feed, source_file, source_line,
        field_no,
        format('{} line {}: {} - {}', source_file, source_line, record_label, message) AS message
    FROM missing_fields
    WHERE verdict = 'accepted'
)
SELECT
    delivered_at,
    row_number() OVER (
        PARTITION BY delivered_at ORDER BY level_no, feed DESC, source_file, source_line, field_no
    ) - 1 AS entry_no,
    level, message, excerpt
FROM entries
