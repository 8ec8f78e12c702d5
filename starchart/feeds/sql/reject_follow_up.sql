-- uses: judged_lines
WITH followed AS (
    SELECT *, nullif(trim(regexp_extract(line_text, '"id":"([^"]*)"', 1), ws), '') AS guessed_id
    FROM judged_lines
    WHERE verdict IN ('invalid_json', 'wrong_type')
), traced AS (
    SELECT *, (
        SELECT min(good.delivered_at) FROM judged_lines AS good
        WHERE good.verdict = 'accepted' AND good.feed = followed.feed
            AND good.record_id = guessed_id AND good.delivered_at >= followed.delivered_at
    ) AS accepted_at
    FROM followed
)
SELECT
    feed, source_file, source_line, reason, guessed_id, accepted_at,
    CASE
        WHEN guessed_id IS NULL THEN 'no_id'
        WHEN accepted_at IS NULL THEN 'outstanding'
        WHEN accepted_at = delivered_at THEN 'same_run'
        ELSE 'later_run'
    END AS status
FROM traced
