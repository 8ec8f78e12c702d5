-- uses: judged_lines
WITH lists(list_name, list_feed, path) AS (
    VALUES
        ('name', 'patient', '$.name'), ('telecom', 'patient', '$.telecom'),
        ('address', 'patient', '$.address'), ('category', 'allergy', '$.category'),
        ('coding', 'allergy', '$.code.coding'), ('reaction', 'allergy', '$.reaction'),
        ('manifestation', 'allergy', '$.reaction[0].manifestation')
), measured AS (
    SELECT list_name, doc, coalesce(json_array_length(doc -> path), 0)::INTEGER AS items
    FROM lists LEFT JOIN judged_lines ON feed = list_feed AND verdict = 'accepted'
)
SELECT
    list_name,
    count(doc) AS records,
    count(doc) FILTER (items = 0) AS with_none,
    count(doc) FILTER (items > 1) AS with_several,
    sum(greatest(items - 1, 0))::BIGINT AS dropped,
    max(items) AS longest
FROM measured
GROUP BY list_name
