-- uses: stage_warnings
SELECT
    feed, delivered_at, source_file,
    count(*) AS line_count,
    count(*) FILTER (verdict = 'blank') AS blank,
    count(*) FILTER (verdict = 'invalid_json') AS invalid_json,
    count(*) FILTER (verdict = 'wrong_type') AS wrong_type,
    count(*) FILTER (verdict = 'missing_id') AS missing_id,
    count(*) FILTER (verdict = 'duplicate') AS duplicates,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(record_label) AS warned,
    count(reason) / nullif(line_count - blank, 0) AS reject_rate
FROM judged_lines
LEFT JOIN (SELECT DISTINCT feed, source_file, source_line, record_label FROM stage_warnings)
    USING (feed, source_file, source_line)
GROUP BY feed, delivered_at, source_file
