-- Reviews per simple moderation tier with mean rating and share.
WITH r AS (SELECT DISTINCT * FROM reviews),
t AS (
    SELECT rating, CASE WHEN label = 'Treatment' AND rating <= 2 THEN 'Tier 1'
        WHEN label IN ('Communication', 'Staff') AND rating <= 3 THEN 'Tier 2'
        WHEN label = 'Positive' THEN 'Approved' ELSE 'Tier 3' END AS tier
    FROM r
)
SELECT tier, CAST(count(*) AS BIGINT) AS reviews,
    round(avg(rating) * 100) / 100 AS mean_rating,
    round(100.0 * count(*) / (SELECT count(*) FROM r) * 10) / 10 AS share_pct
FROM t GROUP BY tier
