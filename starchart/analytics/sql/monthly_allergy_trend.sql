-- uses: joined_facts
WITH counted AS (
    SELECT
        coalesce(category, 'unknown') AS category,
        date_trunc('month', recorded_date)::DATE AS month_start,
        count(*) AS facts
    FROM joined_facts
    WHERE recorded_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT
        category,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM counted
    GROUP BY category
), series AS (
    SELECT category, month_start, coalesce(facts, 0) AS facts
    FROM calendar LEFT JOIN counted USING (category, month_start)
)
SELECT
    *,
    (sum(facts) OVER timeline)::BIGINT AS running_facts,
    (sum(facts) OVER (timeline ROWS 11 PRECEDING))::BIGINT AS trailing_year,
    lag(facts, 12) OVER timeline AS year_before
FROM series
WINDOW timeline AS (PARTITION BY category ORDER BY month_start)
