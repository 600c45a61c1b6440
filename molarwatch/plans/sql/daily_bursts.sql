-- Daily review volume with static and rolling burst flags.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE review_date IS NOT NULL),
lc AS (
    SELECT review_date AS day, label, count(*) AS n FROM r WHERE label IS NOT NULL GROUP BY ALL
),
top AS (
    SELECT day, label AS top_label FROM (
        SELECT day, label, row_number() OVER (PARTITION BY day ORDER BY n DESC, label) AS k FROM lc
    ) WHERE k = 1
),
d AS (
    SELECT review_date AS day, CAST(count(*) AS BIGINT) AS reviews, avg(rating) AS mean_rating,
        CAST(count(*) FILTER (WHERE label IN ('Treatment', 'Communication', 'Staff', 'Waiting Time', 'Pricing')) AS BIGINT)
            AS complaints
    FROM r GROUP BY review_date
),
st AS (SELECT avg(reviews) AS m, stddev_samp(reviews) AS sd FROM d),
w AS (
    SELECT d.*, top.top_label,
        round_even(100.0 * complaints / reviews * 10, 0) / 10 AS complaint_pct,
        round_even(coalesce(avg(reviews) OVER (ORDER BY d.day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), st.m) * 100, 0) / 100
            AS baseline,
        coalesce(reviews > st.m + 2 * st.sd, false) AS static_burst
    FROM d LEFT JOIN top ON d.day = top.day, st
)
SELECT day, reviews, mean_rating, complaints, complaint_pct, top_label, baseline, static_burst,
    reviews > 2 * baseline AS rolling_burst, static_burst OR reviews > 2 * baseline AS burst
FROM w
