-- Date range, weeks covered and reviews per week.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE review_date IS NOT NULL),
a AS (SELECT min(review_date) AS first_date, max(review_date) AS last_date, CAST(count(*) AS BIGINT) AS reviews FROM r),
w AS (SELECT *, CAST(last_date - first_date AS DOUBLE) / 7.0 AS wk FROM a)
SELECT first_date, last_date, round_even(wk * 10, 0) / 10 AS weeks, reviews,
    CASE WHEN wk = 0 THEN NULL ELSE round_even(reviews / wk * 100, 0) / 100 END AS per_week
FROM w
