-- uses: judged_lines
WITH documents AS (
    SELECT feed, delivered_at, doc, count(*) OVER (PARTITION BY feed, delivered_at) AS size
    FROM judged_lines
    WHERE verdict = 'accepted'
), fields AS (
    SELECT feed, delivered_at, size, unnest(list_distinct(json_keys(doc))) AS field_name
    FROM documents
)
SELECT
    feed, delivered_at, field_name, count(*) AS records, count(*) / size AS share,
    min(delivered_at) OVER (PARTITION BY feed, field_name) AS first_seen,
    field_name IN ('resourceType', 'id') OR CASE feed
        WHEN 'patient' THEN field_name IN ('name', 'telecom', 'gender', 'birthDate', 'address')
        ELSE field_name IN
            ('type', 'category', 'criticality', 'code', 'patient', 'recordedDate', 'reaction')
    END AS consumed
FROM fields
GROUP BY feed, delivered_at, field_name, size
