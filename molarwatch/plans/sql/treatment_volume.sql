-- Visit volume per treatment with share, rank, running total and category.
WITH v AS (SELECT DISTINCT * FROM visits),
s AS (
    SELECT CASE t WHEN 'root Canal' THEN 'Root Canal' WHEN 'Aligners' THEN 'Aligner'
        WHEN 'Braces' THEN 'Metal Braces Treatment' WHEN 'Ceramic Braces Treatment' THEN 'Metal Braces Treatment'
        WHEN 'Deep Cleaning' THEN 'Deep Scaling and Root Planing' WHEN 'Gum Surgery' THEN 'Gum Treatment'
        WHEN 'Scaling and Filling' THEN 'Scaling' WHEN 'Wisdom Tooth Extraction' THEN 'Tooth Extraction'
        ELSE t END AS treatment_type, patient_id, visit_number
    FROM (SELECT *, regexp_replace(treatment_type, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM v)
),
g AS (
    SELECT treatment_type, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients,
        round(avg(visit_number) * 100) / 100 AS mean_visit_number
    FROM s GROUP BY treatment_type
),
o AS (
    SELECT *, round(100.0 * visits / sum(visits) OVER () * 100) / 100 AS share_pct,
        CAST(rank() OVER (ORDER BY visits DESC) AS INTEGER) AS volume_rank,
        CAST(sum(visits) OVER (ORDER BY visits DESC, treatment_type ASC NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_visits
    FROM g
)
SELECT treatment_type, visits, patients, mean_visit_number, share_pct, volume_rank, running_visits,
    CASE WHEN share_pct >= 10 THEN 'Core' WHEN share_pct >= 5 THEN 'Standard' ELSE 'Specialist' END AS category
FROM o
