SELECT
    moment::DATE AS census_date, state,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT patient_id) FILTER (phone IS NOT NULL) AS reachable
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS months(moment)
JOIN dim_patient ON effective_from <= moment AND coalesce(effective_to, 'infinity') > moment
WHERE patient_id <> 'UNKNOWN'
GROUP BY ALL
