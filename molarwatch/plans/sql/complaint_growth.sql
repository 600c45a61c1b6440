-- Monthly complaint counts per label with growth, share of month and trend.
WITH r AS (
    SELECT DISTINCT * FROM reviews
    WHERE review_date IS NOT NULL AND label IS NOT NULL AND label NOT IN ('Positive', 'Neutral')
),
g AS (
    SELECT strftime(review_date, '%Y-%m') AS month, label, CAST(count(*) AS BIGINT) AS reviews,
        round(avg(rating) * 100) / 100 AS mean_rating,
        CAST(count(*) FILTER (WHERE rating = 1) AS BIGINT) AS one_star
    FROM r GROUP BY ALL
),
l AS (
    SELECT *, lag(reviews) OVER (PARTITION BY label ORDER BY month) AS prev,
        sum(reviews) OVER (PARTITION BY month) AS month_total
    FROM g
),
o AS (
    SELECT month, label, reviews, mean_rating, one_star,
        CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE round(100.0 * (reviews - prev) / prev * 10) / 10 END AS growth_pct,
        round(100.0 * reviews / month_total * 10) / 10 AS share_pct
    FROM l
)
SELECT *, CASE WHEN growth_pct IS NULL THEN 'FIRST APPEARANCE' WHEN growth_pct >= 50 THEN 'RAPID GROWTH'
    WHEN growth_pct >= 20 THEN 'INCREASING' WHEN growth_pct <= -20 THEN 'DECLINING' ELSE 'STABLE' END AS trend
FROM o
