-- Patients with at least two of the three retention risk signals.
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
s AS (
    SELECT *, CAST(coalesce(primary_treatment IN ('Root Canal', 'Implant', 'Metal Braces Treatment', 'Aligner', 'Gum Treatment', 'Fixed Bridge', 'Partial Denture', 'Complete Denture', 'Deep Scaling and Root Planing', 'Crown/Cap'), false) AS INTEGER)
        + CAST(coalesce(total_visits = 1, false) AS INTEGER)
        + CAST(coalesce(returned_patient = 'No', false) AS INTEGER) AS score
    FROM lp
)
SELECT patient_id, primary_treatment, age, total_visits, returned_patient, CAST(score AS INTEGER) AS score,
    CASE score WHEN 3 THEN 'Critical' WHEN 2 THEN 'High' WHEN 1 THEN 'Medium' ELSE 'Low' END AS level,
    CAST(last_visit_date - first_visit_date AS INTEGER) AS care_span_days
FROM s WHERE score >= 2
