-- Review count and mean rating per quarter and label.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE review_date IS NOT NULL)
SELECT CAST(year(review_date) AS VARCHAR) || 'Q' || CAST(quarter(review_date) AS VARCHAR) AS quarter, label,
    CAST(count(*) AS BIGINT) AS reviews, round_even(avg(rating) * 100, 0) / 100 AS mean_rating
FROM r GROUP BY ALL
