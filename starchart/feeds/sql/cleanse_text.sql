-- uses: judged_lines
WITH fields(field_name, path) AS (
    VALUES
        ('id', '$.id'), ('gender', '$.gender'), ('birthDate', '$.birthDate'),
        ('family', '$.name[0].family'), ('city', '$.address[0].city'),
        ('state', '$.address[0].state'), ('postalCode', '$.address[0].postalCode'),
        ('country', '$.address[0].country')
), found AS (
    SELECT field_name, doc, doc ->> path AS raw, nullif(trim(raw, ws), '') AS cleaned
    FROM fields LEFT JOIN judged_lines ON feed = 'patient' AND verdict = 'accepted'
)
SELECT
    field_name,
    count(doc) - count(raw) AS absent,
    count(raw) - count(cleaned) AS blanked,
    count(*) FILTER (raw <> cleaned) AS trimmed,
    count(*) FILTER (raw = cleaned) AS untouched,
    count(DISTINCT raw) AS distinct_before,
    count(DISTINCT cleaned) AS distinct_after
FROM found
GROUP BY field_name
