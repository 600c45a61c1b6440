-- Risk tier per treatment from its non-return rate and its share of high-visit patients.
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
p AS (SELECT quantile_cont(CAST(total_visits AS DOUBLE), 0.75) AS p75 FROM lp),
g AS (
    SELECT primary_treatment, CAST(count(*) AS BIGINT) AS patients,
        round_even(100.0 * count(*) FILTER (WHERE returned_patient = 'No') / count(*) * 10, 0) / 10 AS non_return_pct,
        round_even(100.0 * count(*) FILTER (WHERE total_visits > p75) / count(*) * 10, 0) / 10 AS high_visit_pct,
        round_even(avg(total_visits) * 10, 0) / 10 AS mean_visits,
        round_even(avg(age) * 10, 0) / 10 AS mean_age
    FROM lp, p GROUP BY primary_treatment
),
s AS (
    SELECT *, CAST((CASE WHEN non_return_pct >= 40 THEN 2 WHEN non_return_pct >= 25 THEN 1 ELSE 0 END)
        + (CASE WHEN high_visit_pct >= 35 THEN 2 WHEN high_visit_pct >= 20 THEN 1 ELSE 0 END) AS INTEGER) AS points
    FROM g
)
SELECT *, CASE WHEN points >= 3 THEN 'CRITICAL' WHEN points = 2 THEN 'HIGH' WHEN points = 1 THEN 'MEDIUM' ELSE 'LOW' END AS tier
FROM s
