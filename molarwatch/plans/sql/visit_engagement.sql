-- Visit-count statistics and engagement level per primary treatment with at least 3 patients.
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
    SELECT primary_treatment, CAST(count(*) AS BIGINT) AS patients, avg(total_visits) AS m,
        avg(CAST(total_visits AS DOUBLE) * CAST(total_visits AS DOUBLE)) AS m2,
        min(total_visits) AS min_visits, max(total_visits) AS max_visits,
        count(*) FILTER (WHERE total_visits >= 5) AS high, count(*) FILTER (WHERE total_visits = 1) AS single
    FROM lp GROUP BY primary_treatment HAVING count(*) >= 3
),
o AS (
    SELECT primary_treatment, patients, round(m * 100) / 100 AS mean_visits, min_visits, max_visits,
        CAST(max_visits - min_visits AS INTEGER) AS visit_range,
        round(sqrt(round((m2 - m * m) * 100) / 100) * 100) / 100 AS sd_visits,
        round(100.0 * high / patients * 10) / 10 AS high_pct,
        round(100.0 * single / patients * 10) / 10 AS single_pct
    FROM g
)
SELECT *, CAST(rank() OVER (ORDER BY mean_visits DESC) AS INTEGER) AS mean_rank,
    round((mean_visits - avg(mean_visits) OVER ()) * 100) / 100 AS deviation,
    CASE WHEN high_pct >= 30 THEN 'HIGH' WHEN high_pct >= 15 THEN 'MEDIUM' ELSE 'LOW' END AS level
FROM o
