-- uses: missing_fields
SELECT feed, source_file, source_line, field_name, delivered_at, record_label, message
FROM missing_fields
WHERE verdict = 'accepted'
