-- Null count and share of every column of the raw base tables.
WITH t AS (
    SELECT 'reviews' AS table_name, column_name, null_count, n FROM (
        UNPIVOT (SELECT count(*) - count(review_id) AS review_id, count(*) - count(reviewer_name) AS reviewer_name,
            count(*) - count(rating) AS rating, count(*) - count(review_date) AS review_date,
            count(*) - count(review_text) AS review_text, count(*) - count(label) AS label,
            count(*) - count(sentiment) AS sentiment FROM reviews)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count
    ), (SELECT count(*) AS n FROM reviews)
    UNION ALL
    SELECT 'patients', column_name, null_count, n FROM (
        UNPIVOT (SELECT count(*) - count(patient_id) AS patient_id, count(*) - count(age) AS age,
            count(*) - count(gender) AS gender, count(*) - count(primary_treatment) AS primary_treatment,
            count(*) - count(returned_patient) AS returned_patient, count(*) - count(total_visits) AS total_visits,
            count(*) - count(first_visit_date) AS first_visit_date, count(*) - count(last_visit_date) AS last_visit_date
            FROM patients)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count
    ), (SELECT count(*) AS n FROM patients)
    UNION ALL
    SELECT 'visits', column_name, null_count, n FROM (
        UNPIVOT (SELECT count(*) - count(visit_id) AS visit_id, count(*) - count(patient_id) AS patient_id,
            count(*) - count(visit_date) AS visit_date, count(*) - count(treatment_type) AS treatment_type,
            count(*) - count(visit_number) AS visit_number, count(*) - count(treatment_status) AS treatment_status
            FROM visits)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count
    ), (SELECT count(*) AS n FROM visits)
)
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
    round_even(100.0 * null_count / n * 10, 0) / 10 AS null_pct
FROM t
