WITH published(year, ratio) AS (VALUES (2011, 1.98), (2012, 1.98), (2013, 1.98), (2015, 2.0), (2016, 2.01), (2018, 1.96)),
answered AS (SELECT year, avg(total_staff) AS ratio FROM employer_survey WHERE total_staff BETWEEN 1 AND 9 GROUP BY year),
ratios AS (
    SELECT year - 1 AS year, ratio FROM answered
    UNION ALL
    SELECT year - 1, ratio FROM published WHERE year NOT IN (SELECT year FROM answered)
)
SELECT r.year::INTEGER AS year, (SELECT avg(ratio) FROM ratios o WHERE o.year BETWEEN r.year - 2 AND r.year) AS posts_per_employer
FROM ratios r
