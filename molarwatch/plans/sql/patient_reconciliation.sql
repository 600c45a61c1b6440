WITH recorded AS (
    SELECT patient_id, count(*) AS visits, min(visit_date) AS first_visit, max(visit_date) AS last_visit
    FROM (SELECT DISTINCT * FROM visits)
    GROUP BY patient_id
), compared AS (
    SELECT patient_id, coalesce(v.visits, 0) AS visits, v.first_visit, v.last_visit,
        p.known IS NULL AS unknown_patient,
        p.known IS NOT NULL AND p.total_visits IS DISTINCT FROM coalesce(v.visits, 0) AS count_differs,
        p.known IS NOT NULL AND (v.visits IS NULL OR p.first_visit_date IS DISTINCT FROM v.first_visit) AS first_differs,
        p.known IS NOT NULL AND (v.visits IS NULL OR p.last_visit_date IS DISTINCT FROM v.last_visit) AS last_differs,
        p.known IS NOT NULL AND p.returned_patient IS DISTINCT FROM
            CASE WHEN coalesce(v.visits, 0) > 1 THEN 'Yes' ELSE 'No' END AS returned_differs
    FROM (SELECT DISTINCT *, true AS known FROM patients) p
    FULL JOIN recorded v USING (patient_id)
)
SELECT * FROM compared
WHERE unknown_patient OR count_differs OR first_differs OR last_differs OR returned_differs
