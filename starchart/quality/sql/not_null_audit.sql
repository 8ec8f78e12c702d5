WITH filled AS (
    UNPIVOT (
        SELECT 'draft_dim_patient' AS table_name, count(*) AS row_count,
            count(COLUMNS(['patient_key', 'patient_id', 'effective_from', 'is_current']))
        FROM draft_dim_patient
        UNION ALL BY NAME
        SELECT 'draft_fact' AS table_name, count(*) AS row_count,
            count(COLUMNS(* EXCLUDE (recorded_date, source_file)))
        FROM draft_fact
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE not_null
)
SELECT table_name, column_name, row_count, row_count - not_null AS null_count, null_count = 0 AS passed
FROM filled
