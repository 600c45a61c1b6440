-- Normalised review text and its 40-character fingerprint.
WITH r AS (SELECT DISTINCT * FROM reviews),
n AS (
    SELECT review_id,
        regexp_replace(regexp_replace(lower(coalesce(review_text, '')), '[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS normalised
    FROM r
)
SELECT review_id, normalised, substring(normalised, 1, 40) AS fingerprint FROM n
