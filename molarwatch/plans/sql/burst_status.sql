-- Days well above their trailing seven-row baseline.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE review_date IS NOT NULL),
d AS (
    SELECT review_date AS day, CAST(count(*) AS BIGINT) AS reviews,
        CAST(count(*) FILTER (WHERE rating <= 2) AS BIGINT) AS low,
        round(avg(rating) * 100) / 100 AS mean_rating
    FROM r GROUP BY review_date
),
w AS (
    SELECT *, round(avg(reviews) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 100) / 100 AS baseline,
        CAST(reviews - lag(reviews) OVER (ORDER BY day) AS BIGINT) AS change
    FROM d
),
s AS (
    SELECT *, CASE WHEN reviews >= 3 * baseline THEN 'BURST DETECTED' WHEN reviews >= 2 * baseline THEN 'ELEVATED' END AS status
    FROM w
)
SELECT day, reviews, baseline,
    CASE WHEN baseline = 0 THEN NULL ELSE round(reviews / baseline * 100) / 100 END AS ratio,
    change, low, mean_rating, status
FROM s WHERE status IS NOT NULL
