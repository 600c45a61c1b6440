-- Patients with a long span of care but at most two visits.
WITH lp AS (
    WITH p AS (SELECT DISTINCT * FROM patients),
    s AS (SELECT *, regexp_replace(primary_treatment, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM p)
    SELECT patient_id, age, gender,
        CASE t WHEN 'root Canal' THEN 'Root Canal' WHEN 'Aligners' THEN 'Aligner'
            WHEN 'Braces' THEN 'Metal Braces Treatment' WHEN 'Ceramic Braces Treatment' THEN 'Metal Braces Treatment'
            WHEN 'Deep Cleaning' THEN 'Deep Scaling and Root Planing' WHEN 'Gum Surgery' THEN 'Gum Treatment'
            WHEN 'Scaling and Filling' THEN 'Scaling' WHEN 'Wisdom Tooth Extraction' THEN 'Tooth Extraction'
            ELSE t END AS primary_treatment,
        returned_patient, total_visits, first_visit_date, last_visit_date
    FROM s
),
p AS (SELECT quantile_cont(CAST(last_visit_date - first_visit_date AS DOUBLE), 0.75) AS p75 FROM lp)
SELECT patient_id, primary_treatment, total_visits, CAST(last_visit_date - first_visit_date AS INTEGER) AS care_span_days
FROM lp, p WHERE last_visit_date - first_visit_date > p75 AND total_visits <= 2
