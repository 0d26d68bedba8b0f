WITH /*panel*/,
m AS (SELECT location_id, avg(number_of_beds) AS mb FROM snap WHERE care_home = 'Y' GROUP BY location_id)
SELECT s.location_id, s.snapshot_date, s.care_home,
       CASE WHEN s.care_home = 'Y' AND s.number_of_beds IS NULL THEN trunc(m.mb)::INTEGER ELSE s.number_of_beds END AS beds_filled
FROM snap s LEFT JOIN m USING (location_id)
