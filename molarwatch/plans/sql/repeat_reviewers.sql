-- Reviewers with more than one review, ranked by volume, with a risk pattern.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE reviewer_name IS NOT NULL),
g AS (
    SELECT reviewer_name, CAST(count(*) AS BIGINT) AS reviews, round(avg(rating) * 100) / 100 AS mean_rating,
        CAST(max(rating) - min(rating) AS INTEGER) AS spread,
        CAST(max(review_date) - min(review_date) AS INTEGER) AS span_days,
        CAST(count(*) FILTER (WHERE rating <= 2) AS BIGINT) AS low,
        CAST(count(*) FILTER (WHERE label = 'Treatment') AS BIGINT) AS treatment,
        coalesce(string_agg(label, ', ' ORDER BY review_date NULLS FIRST, review_id) FILTER (WHERE label IS NOT NULL), '') AS labels
    FROM r GROUP BY reviewer_name HAVING count(*) > 1
)
SELECT reviewer_name, reviews, CAST(rank() OVER (ORDER BY reviews DESC) AS INTEGER) AS volume_rank,
    mean_rating, spread, span_days, low, treatment, labels,
    CASE WHEN reviews >= 3 AND mean_rating < 2.5 THEN 'HIGH RISK'
        WHEN treatment > 0 AND mean_rating < 3 THEN 'MEDIUM RISK'
        WHEN spread >= 3 THEN 'REVIEW INCONSISTENCY' ELSE 'MONITOR' END AS pattern
FROM g
