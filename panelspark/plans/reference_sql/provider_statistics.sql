WITH /*panel*/,
ar AS (
    SELECT *, strptime(submission_date, '%d-%b-%y')::DATE AS sd FROM annual_returns
    WHERE people_directly_employed > 0 AND return_type IN ('Residential', 'Community')
), ark AS (
    SELECT DISTINCT location_id, sd, year(sd) AS y, return_type, people_directly_employed, staff_leavers,
           staff_vacancies, number_of_beds
    FROM ar QUALIFY sd = max(sd) OVER (PARTITION BY location_id, year(sd))
), rm AS (SELECT location_id, avg(people_directly_employed) AS rmean FROM ark GROUP BY location_id)
SELECT p.provider_id, p.snapshot_date, count(*) AS locations, count(p.establishment_id) AS with_account,
       count(p.workplace_posts) AS with_posts, sum(p.number_of_beds)::BIGINT AS beds,
       count(rm.rmean) AS return_count, sum(rm.rmean) AS return_sum
FROM panel p LEFT JOIN rm USING (location_id)
GROUP BY ALL
