-- Patients who never returned, per primary treatment.
WITH p AS (SELECT DISTINCT * FROM patients),
s AS (
    SELECT CASE t WHEN 'root Canal' THEN 'Root Canal' WHEN 'Aligners' THEN 'Aligner'
        WHEN 'Braces' THEN 'Metal Braces Treatment' WHEN 'Ceramic Braces Treatment' THEN 'Metal Braces Treatment'
        WHEN 'Deep Cleaning' THEN 'Deep Scaling and Root Planing' WHEN 'Gum Surgery' THEN 'Gum Treatment'
        WHEN 'Scaling and Filling' THEN 'Scaling' WHEN 'Wisdom Tooth Extraction' THEN 'Tooth Extraction'
        ELSE t END AS primary_treatment, returned_patient
    FROM (SELECT *, regexp_replace(primary_treatment, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM p)
)
SELECT primary_treatment, CAST(count(*) AS BIGINT) AS patients,
    CAST(count(*) FILTER (WHERE returned_patient = 'No') AS BIGINT) AS never_returned,
    CAST(count(*) FILTER (WHERE returned_patient = 'Yes') AS BIGINT) AS returned,
    round(100.0 * count(*) FILTER (WHERE returned_patient = 'No') / count(*) * 100) / 100 AS dropout_pct
FROM s GROUP BY primary_treatment
