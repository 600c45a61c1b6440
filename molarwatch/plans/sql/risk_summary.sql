-- Review count and mean rating per label and risk level.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT label,
    CASE label WHEN 'Treatment' THEN 'High Risk' WHEN 'Communication' THEN 'Needs Review'
        WHEN 'Staff' THEN 'Needs Review' WHEN 'Waiting Time' THEN 'Needs Review'
        WHEN 'Pricing' THEN 'Needs Review' WHEN 'Positive' THEN 'Safe' WHEN 'Neutral' THEN 'Safe' END AS risk_level,
    CAST(count(*) AS BIGINT) AS reviews,
    round_even(avg(rating) * 100, 0) / 100 AS mean_rating
FROM r GROUP BY ALL
