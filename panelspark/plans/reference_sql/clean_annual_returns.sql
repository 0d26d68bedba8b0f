WITH a AS (
    SELECT *, strptime(submission_date, '%d-%b-%y')::DATE AS sd FROM annual_returns
    WHERE people_directly_employed > 0 AND return_type IN ('Residential', 'Community')
), k AS (
    SELECT * FROM a QUALIFY sd = max(sd) OVER (PARTITION BY location_id, year(sd))
)
SELECT DISTINCT location_id, sd AS submission_date, year(sd)::INTEGER AS submission_year,
       CASE WHEN return_type = 'Residential' THEN 'Y' ELSE 'N' END AS care_home,
       people_directly_employed, staff_leavers, staff_vacancies, number_of_beds
FROM k
