-- One-row summary of the distribution of visits per patient.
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
st AS (
    SELECT CAST(count(*) AS BIGINT) AS patients, avg(total_visits) AS m, stddev_samp(total_visits) AS sd,
        min(total_visits) AS min_visits, max(total_visits) AS max_visits,
        quantile_cont(CAST(total_visits AS DOUBLE), [0.5, 0.75, 0.9, 0.95, 0.99]) AS q
    FROM lp
),
o AS (SELECT CAST(count(*) AS BIGINT) AS outliers FROM lp, st WHERE total_visits > m + 2 * sd),
le AS (
    SELECT CAST(count(*) AS BIGINT) AS low_engagement FROM lp,
        (SELECT quantile_cont(CAST(last_visit_date - first_visit_date AS DOUBLE), 0.75) AS p75 FROM lp) p
    WHERE last_visit_date - first_visit_date > p75 AND total_visits <= 2
)
SELECT patients, round_even(m * 100, 0) / 100 AS mean, round_even(sd * 100, 0) / 100 AS sd,
    round_even((m + 2 * sd) * 100, 0) / 100 AS threshold, min_visits, max_visits,
    q[1] AS p50, q[2] AS p75, q[3] AS p90, q[4] AS p95, q[5] AS p99,
    outliers, round_even(100.0 * outliers / patients * 10, 0) / 10 AS outlier_pct, low_engagement
FROM st, o, le
