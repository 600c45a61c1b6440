-- Four behavioural flags per reviewer and a suspicion level.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE reviewer_name IS NOT NULL),
busy AS (
    SELECT reviewer_name, max(n) AS busiest FROM (
        SELECT reviewer_name, review_date, count(*) AS n FROM r WHERE review_date IS NOT NULL GROUP BY ALL
    ) GROUP BY reviewer_name
),
g AS (
    SELECT reviewer_name, CAST(count(*) AS BIGINT) AS reviews, avg(rating) AS m, min(rating) AS lo, max(rating) AS hi,
        CAST(count(DISTINCT review_date) AS BIGINT) AS active_days, CAST(count(DISTINCT label) AS BIGINT) AS distinct_labels,
        bool_or(rating <= 2) AS has_low, bool_or(rating >= 4) AS has_high
    FROM r GROUP BY reviewer_name
),
f AS (
    SELECT g.reviewer_name, reviews, round_even(m * 100, 0) / 100 AS mean_rating, CAST(hi - lo AS INTEGER) AS rating_range,
        CAST(coalesce(busiest, 0) AS BIGINT) AS busiest_day, active_days, distinct_labels,
        coalesce(busiest > 1, false) AS same_day,
        reviews > 1 AND coalesce(lo = hi, false) AS equal_ratings,
        reviews >= 3 AS prolific,
        coalesce(has_low, false) AND coalesce(has_high, false) AS polarised
    FROM g LEFT JOIN busy ON g.reviewer_name = busy.reviewer_name
),
s AS (
    SELECT *, CAST(CAST(same_day AS INTEGER) + CAST(equal_ratings AS INTEGER) + CAST(prolific AS INTEGER)
        + CAST(polarised AS INTEGER) AS INTEGER) AS flags FROM f
)
SELECT *, CASE WHEN flags >= 3 THEN 'High' WHEN flags = 2 THEN 'Medium' WHEN flags = 1 THEN 'Low' ELSE 'Clean' END AS level
FROM s
