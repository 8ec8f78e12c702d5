-- uses: judged_lines
WITH picked AS (
    SELECT
        *,
        trim(doc ->> '$.patient.reference', ws) AS target,
        list_filter(doc ->> '$.category[*]', lambda item: trim(item, ws) <> '')[1] AS raw_category,
        doc -> '$.code.coding[0]' AS allergen,
        doc -> '$.reaction[0].manifestation[0].coding[0]' AS symptom,
        nullif(trim(doc ->> '$.recordedDate', ws), '') AS recorded_text,
        regexp_extract(
            recorded_text,
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?'
                || '(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?$',
            ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'offset_hh', 'offset_mm']
        ) AS t
    FROM judged_lines
    WHERE feed = 'allergy' AND usable
)
SELECT
    record_id AS allergy_id,
    CASE WHEN contains(target, '/') THEN string_split(target, '/')[-1] END AS patient_id,
    nullif(trim(doc ->> '$.type', ws), '') AS allergy_type,
    CASE
        WHEN lower(trim(raw_category, ws)) = 'environmental' THEN 'environment'
        WHEN lower(trim(raw_category, ws))
            IN ('food', 'medication', 'environment', 'biologic', 'pet allergy')
            THEN lower(trim(raw_category, ws))
    END AS category,
    nullif(trim(doc ->> '$.criticality', ws), '') AS criticality,
    nullif(trim(allergen ->> '$.system', ws), '') AS allergen_system,
    nullif(trim(allergen ->> '$.code', ws), '') AS allergen_code,
    coalesce(
        nullif(trim(allergen ->> '$.display', ws), ''), nullif(trim(doc ->> '$.code.text', ws), '')
    ) AS allergen_display,
    nullif(trim(symptom ->> '$.code', ws), '') AS reaction_code,
    nullif(trim(symptom ->> '$.display', ws), '') AS reaction_display,
    lower(nullif(trim(doc ->> '$.reaction[0].severity', ws), '')) AS severity,
    try_cast(CASE WHEN t.day >= '0001' THEN t.day END AS TIMESTAMP)
        + to_minutes(60 * ('0' || t.hh)::INTEGER + ('0' || t.mm)::INTEGER)
        + to_microseconds(('0' || t.ss || rpad(t.fraction, 6, '0'))::BIGINT)
        + to_minutes(
            if(t.sign = '-', 1, -1)
            * (60 * ('0' || t.offset_hh)::INTEGER + ('0' || t.offset_mm)::INTEGER)
        ) AS recorded_date,
    source_file, source_line, delivered_at, raw_category, recorded_text, verdict
FROM picked
