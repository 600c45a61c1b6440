-- Every review whose non-empty normalised text is shared with another review.
WITH r AS (SELECT DISTINCT * FROM reviews),
n AS (
    SELECT review_id, reviewer_name,
        regexp_replace(regexp_replace(lower(coalesce(review_text, '')), '[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS normalised
    FROM r
),
g AS (SELECT *, count(*) OVER (PARTITION BY normalised) AS group_size FROM n WHERE normalised <> '')
SELECT review_id, reviewer_name, normalised, CAST(group_size AS BIGINT) AS group_size, 1.0::DOUBLE AS similarity
FROM g WHERE group_size > 1
