-- Fully repeated rows of each raw base table.
SELECT 'reviews' AS table_name, CAST((SELECT count(*) FROM reviews) AS BIGINT) AS total_rows,
    CAST((SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'patients', CAST((SELECT count(*) FROM patients) AS BIGINT),
    CAST((SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT)
UNION ALL
SELECT 'visits', CAST((SELECT count(*) FROM visits) AS BIGINT),
    CAST((SELECT count(*) FROM visits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visits)) AS BIGINT)
