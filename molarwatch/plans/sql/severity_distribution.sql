-- Reviews per severity and their share of all reviews.
WITH r AS (SELECT DISTINCT * FROM reviews),
s AS (
    SELECT CASE WHEN label = 'Positive' THEN 'Safe' WHEN label = 'Neutral' THEN 'Low'
        WHEN rating IS NULL THEN 'Medium'
        WHEN label = 'Treatment' AND rating <= 2 THEN 'Critical'
        WHEN label = 'Treatment' AND rating = 3 THEN 'High'
        WHEN label IN ('Communication', 'Staff', 'Waiting Time', 'Pricing') AND rating <= 2 THEN 'High'
        ELSE 'Medium' END AS severity
    FROM r
)
SELECT severity, CAST(count(*) AS BIGINT) AS reviews,
    round_even(100.0 * count(*) / (SELECT count(*) FROM r) * 10, 0) / 10 AS share_pct
FROM s GROUP BY severity
