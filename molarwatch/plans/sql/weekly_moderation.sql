-- Weekly moderation load on Monday-based weeks.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE review_date IS NOT NULL),
w AS (
    SELECT CAST(year(review_date) AS VARCHAR) || '-'
        || lpad(CAST((dayofyear(review_date) + 6 - (isodow(review_date) - 1)) // 7 AS VARCHAR), 2, '0') AS week,
        label, rating
    FROM r
),
g AS (
    SELECT week, CAST(count(*) AS BIGINT) AS total,
        CAST(count(*) FILTER (WHERE label IS NULL OR label <> 'Positive') AS BIGINT) AS flagged,
        CAST(count(*) FILTER (WHERE label = 'Treatment' AND rating <= 2) AS BIGINT) AS tier1,
        round(avg(rating) * 100) / 100 AS mean_rating
    FROM w GROUP BY week
),
l AS (SELECT *, lag(flagged) OVER (ORDER BY week) AS prev FROM g)
SELECT week, total, flagged, tier1, mean_rating,
    CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE round(100.0 * (flagged - prev) / prev * 10) / 10 END
        AS flagged_change_pct,
    CAST(sum(flagged) OVER (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_flagged
FROM l
