-- Every line of both feeds with its verdict. ws holds the characters that count as white space.
WITH lines AS (
    SELECT 'patient' AS feed, 'Patient' AS expected, * FROM patient_feed
    UNION ALL
    SELECT 'allergy', 'AllergyIntolerance', * FROM allergy_feed
), white_space AS (
    SELECT string_agg(chr(code::INTEGER), '') AS ws
    FROM range(1, 12289) AS codes(code)
    WHERE regexp_matches(chr(code::INTEGER), '[\x09-\x0d\x1c-\x1f\x85\p{Z}]')
), trimmed AS (
    SELECT *, (SELECT ws FROM white_space) AS ws FROM lines
), decoded AS (
    SELECT
        *,
        trim(raw_line, ws) AS line_text,
        -- DuckDB's parser lets trailing commas, NaN and Infinity pass.
        CASE WHEN json_valid(line_text) AND NOT regexp_matches(
            regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN line_text END AS doc,
        nullif(trim(doc ->> '$.id', ws), '') AS record_id,
        CASE
            WHEN line_text = '' THEN 'blank'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN (doc ->> '$.resourceType') IS DISTINCT FROM expected THEN 'wrong_type'
            WHEN record_id IS NULL THEN 'missing_id'
        END AS fault
    FROM trimmed
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed, delivered_at, record_id, fault ORDER BY source_file, source_line
    ) AS copy_no
    FROM decoded
)
SELECT
    feed, source_file, source_line, delivered_at, line_text, doc, record_id, ws,
    fault IS NULL AS usable,
    coalesce(fault, if(copy_no = 1, 'accepted', 'duplicate')) AS verdict,
    CASE verdict
        WHEN 'invalid_json' THEN 'invalid JSON'
        WHEN 'wrong_type' THEN
            if(feed = 'patient', 'not a Patient record', 'not an AllergyIntolerance record')
        WHEN 'missing_id' THEN 'missing id'
        WHEN 'duplicate' THEN 'duplicate ' || feed || ' id'
    END AS reason
FROM ranked
