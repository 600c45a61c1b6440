-- Review counts and mean rating by label and by rating.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT 'label' AS dimension, label AS value, CAST(count(*) AS BIGINT) AS reviews, avg(rating) AS mean_rating
FROM r GROUP BY label
UNION ALL
SELECT 'rating', CAST(rating AS VARCHAR), CAST(count(*) AS BIGINT), avg(rating)
FROM r GROUP BY rating
