-- uses: judged_lines
SELECT feed, source_file, source_line, reason, line_text AS raw_line, delivered_at AS rejected_at
FROM judged_lines
WHERE reason IS NOT NULL
