SELECT
    allergen_code,
    count(*) AS records,
    count(DISTINCT allergen_display) AS displays,
    count(DISTINCT allergen_system) AS systems,
    count(DISTINCT category) AS categories,
    max(allergen_display) AS greatest_display,
    first(allergen_display ORDER BY uses DESC, allergen_display) AS commonest_display
FROM (
    SELECT *, count(allergen_display) OVER (PARTITION BY allergen_code, allergen_display) AS uses
    FROM stg_allergy
    WHERE allergen_code IS NOT NULL
)
GROUP BY allergen_code
HAVING greatest(displays, systems, categories) > 1
