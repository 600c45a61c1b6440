-- The Critical and High cases of the moderation queue, keeping their full-queue positions.
WITH q AS (
    WITH r AS (SELECT DISTINCT * FROM reviews),
    h AS (
        SELECT reviewer_name, count(*) > 1 AND coalesce(avg(rating) < 3, false) AS repeat_low
        FROM r WHERE reviewer_name IS NOT NULL GROUP BY reviewer_name
    ),
    s AS (
        SELECT r.review_id, r.reviewer_name, r.rating, r.review_date, r.label,
            CASE r.label WHEN 'Treatment' THEN 'High Risk' WHEN 'Communication' THEN 'Needs Review'
                WHEN 'Staff' THEN 'Needs Review' WHEN 'Waiting Time' THEN 'Needs Review'
                WHEN 'Pricing' THEN 'Needs Review' WHEN 'Positive' THEN 'Safe' WHEN 'Neutral' THEN 'Safe' END AS risk_level,
            CASE WHEN r.label = 'Positive' THEN 'Safe' WHEN r.label = 'Neutral' THEN 'Low'
                WHEN r.rating IS NULL THEN 'Medium'
                WHEN r.label = 'Treatment' AND r.rating <= 2 THEN 'Critical'
                WHEN r.label = 'Treatment' AND r.rating = 3 THEN 'High'
                WHEN r.label IN ('Communication', 'Staff', 'Waiting Time', 'Pricing') AND r.rating <= 2 THEN 'High'
                ELSE 'Medium' END AS severity,
            round_even(
                CAST(CASE r.label WHEN 'Treatment' THEN 5 WHEN 'Communication' THEN 4 WHEN 'Staff' THEN 3
                    WHEN 'Waiting Time' THEN 2 WHEN 'Pricing' THEN 2 WHEN 'Neutral' THEN 1 ELSE 0 END AS DOUBLE)
                * CAST(6 - r.rating AS DOUBLE)
                * CASE WHEN coalesce(DATE '2026-01-01' - r.review_date <= 90, false) THEN 1.5 ELSE 1.0 END
                * CASE WHEN coalesce(h.repeat_low, false) THEN 1.2 ELSE 1.0 END
                * 100.0, 0) / 100.0 AS risk_score
        FROM r LEFT JOIN h ON r.reviewer_name = h.reviewer_name
    ),
    o AS (
        SELECT *, CASE severity WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3
            WHEN 'Low' THEN 4 WHEN 'Safe' THEN 5 END AS sev_order FROM s
    )
    SELECT review_id, reviewer_name, rating, review_date, label, risk_level, severity,
        'P' || CAST(sev_order AS VARCHAR) AS priority, risk_score,
        CAST(row_number() OVER (ORDER BY sev_order, rating ASC NULLS LAST, risk_score DESC NULLS LAST, review_id) AS BIGINT)
            AS queue_position,
        printf('CASE_%04d', row_number() OVER (ORDER BY sev_order, rating ASC NULLS LAST, risk_score DESC NULLS LAST, review_id))
            AS case_id
    FROM o
)
SELECT * FROM q WHERE severity IN ('Critical', 'High')
