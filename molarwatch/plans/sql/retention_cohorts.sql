-- Patients of each first-visit month that came back in every later month.
WITH v AS (
    SELECT DISTINCT patient_id, 12 * year(visit_date) + month(visit_date) - 1 AS m FROM visits
),
c AS (SELECT patient_id, min(m) AS c FROM v GROUP BY patient_id),
n AS (SELECT c, count(*) AS patients FROM c GROUP BY c),
a AS (SELECT c.c, v.m, count(*) AS active FROM v JOIN c USING (patient_id) GROUP BY c.c, v.m),
g AS (SELECT c, patients, unnest(range(c, (SELECT max(m) FROM v) + 1)) AS m FROM n)
SELECT printf('%04d-%02d', g.c // 12, g.c % 12 + 1) AS cohort, CAST(g.m - g.c AS INTEGER) AS months_since, g.patients,
    coalesce(a.active, 0) AS active, 100.0 * coalesce(a.active, 0) / g.patients AS active_pct
FROM g LEFT JOIN a ON a.c = g.c AND a.m = g.m
