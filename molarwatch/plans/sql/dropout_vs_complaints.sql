-- Dropout rate per treatment beside the overall Treatment-review figures, with a status.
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
g AS (
    SELECT primary_treatment, CAST(count(*) AS BIGINT) AS patients,
        CAST(count(*) FILTER (WHERE returned_patient = 'No') AS BIGINT) AS dropouts,
        CAST(count(*) FILTER (WHERE returned_patient = 'No' AND total_visits = 1) AS BIGINT) AS single_visit_dropouts
    FROM lp GROUP BY primary_treatment
),
o AS (
    SELECT primary_treatment, patients, dropouts, single_visit_dropouts,
        round(100.0 * dropouts / patients * 10) / 10 AS dropout_pct,
        CAST(row_number() OVER (ORDER BY 100.0 * dropouts / patients DESC, primary_treatment ASC NULLS LAST) AS INTEGER)
            AS position,
        lag(round(100.0 * dropouts / patients * 10) / 10)
            OVER (ORDER BY 100.0 * dropouts / patients DESC, primary_treatment ASC NULLS LAST) AS prev_pct
    FROM g
),
r AS (
    SELECT CAST(count(*) AS BIGINT) AS complaint_reviews, CAST(count(*) FILTER (WHERE rating = 1) AS BIGINT) AS one_star,
        round(avg(rating) * 100) / 100 AS mean_rating,
        round(100.0 * count(*) FILTER (WHERE rating <= 2) / count(*) * 10) / 10 AS low_pct
    FROM (SELECT DISTINCT * FROM reviews) WHERE label = 'Treatment'
)
SELECT o.*, r.*,
    CASE WHEN dropout_pct > 30 AND mean_rating < 2 THEN 'CRITICAL' WHEN dropout_pct > 20 THEN 'HIGH'
        WHEN dropout_pct > 10 THEN 'MODERATE' ELSE 'STABLE' END AS status
FROM o, r
