WITH s AS (
    SELECT location_id, count(people_directly_employed) AS n, max(people_directly_employed) AS mx
    FROM annual_returns GROUP BY location_id
)
SELECT a.location_id, a.submission_date, a.people_directly_employed,
       CASE WHEN s.mx >= 100 AND s.n < 2 THEN NULL ELSE a.people_directly_employed END AS people_cleaned
FROM annual_returns a LEFT JOIN s USING (location_id)
