-- Mean rating per complaint label with a risk band.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE label IN ('Treatment', 'Communication', 'Staff', 'Waiting Time', 'Pricing')),
g AS (SELECT label, CAST(count(*) AS BIGINT) AS reviews, round_even(avg(rating) * 100, 0) / 100 AS mean_rating FROM r GROUP BY label)
SELECT label, reviews, mean_rating,
    CASE WHEN mean_rating < 2 THEN 'HIGH RISK' WHEN mean_rating < 3 THEN 'MODERATE' ELSE 'STABLE' END AS band
FROM g
