-- Completion rate per treatment with its position and performance quartile.
WITH v AS (SELECT DISTINCT * FROM visits),
s AS (
    SELECT CASE t WHEN 'root Canal' THEN 'Root Canal' WHEN 'Aligners' THEN 'Aligner'
        WHEN 'Braces' THEN 'Metal Braces Treatment' WHEN 'Ceramic Braces Treatment' THEN 'Metal Braces Treatment'
        WHEN 'Deep Cleaning' THEN 'Deep Scaling and Root Planing' WHEN 'Gum Surgery' THEN 'Gum Treatment'
        WHEN 'Scaling and Filling' THEN 'Scaling' WHEN 'Wisdom Tooth Extraction' THEN 'Tooth Extraction'
        ELSE t END AS treatment_type, treatment_status
    FROM (SELECT *, regexp_replace(treatment_type, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM v)
),
g AS (
    SELECT treatment_type, CAST(count(*) AS BIGINT) AS visits,
        CAST(count(*) FILTER (WHERE treatment_status = 'Completed') AS BIGINT) AS completed
    FROM s GROUP BY treatment_type
),
o AS (
    SELECT *, 100.0 * completed / visits AS raw_rate,
        row_number() OVER (ORDER BY 100.0 * completed / visits DESC, treatment_type ASC NULLS LAST) AS position,
        ntile(4) OVER (ORDER BY 100.0 * completed / visits DESC, treatment_type ASC NULLS LAST) AS quartile_no
    FROM g
)
SELECT treatment_type, visits, completed, visits - completed AS other,
    round(raw_rate * 100) / 100 AS rate, round((100.0 - raw_rate) * 100) / 100 AS gap,
    CAST(position AS INTEGER) AS position, CAST(quartile_no AS INTEGER) AS quartile_no,
    CASE quartile_no WHEN 1 THEN 'Top Performer' WHEN 2 THEN 'Above Average' WHEN 3 THEN 'Below Average'
        ELSE 'Needs Intervention' END AS quartile
FROM o
